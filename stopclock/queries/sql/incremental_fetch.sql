WITH days AS (
    SELECT feed_id, DATE '2025-03-01' + unnest(range(30) || [NULL])::INT AS feed_date
    FROM (SELECT feed_id FROM feed_responses UNION SELECT feed_id FROM staged_files)
), files AS (
    SELECT feed_id, feed_date, file_name, file_text,
           floor((epoch(TIMESTAMPTZ '2025-03-31 13:00:00+00') - epoch(written_at)) / 86400)::INT
               AS age_days,
           CASE WHEN age_days IS NULL THEN 'missing'
                WHEN age_days < if(feed_date IS NULL, 30, 14) THEN 'fresh'
                ELSE 'stale' END AS state
    FROM (SELECT *, coalesce('trains_' || feed_date || '.json', 'stations.json') AS file_name
          FROM days)
    LEFT JOIN staged_files USING (feed_id, file_name)
), wanted AS (
    SELECT feed_id, feed_date FROM files WHERE state <> 'fresh' AND feed_date IS NOT NULL
)
SELECT feed_id, file_name, age_days, state,
       coalesce(outcome = 'landed', false) AS fetched,
       CASE WHEN fetched THEN coalesce(strlen(body), 0)
            WHEN state = 'fresh' THEN coalesce(strlen(file_text), 0) END AS staged_bytes
FROM files LEFT JOIN $fetch_outcomes USING (feed_id, feed_date)
