-- Both states are built from nothing, which the job's second run must equal.
WITH wanted AS (
    SELECT feed_id, feed_date
    FROM $feed_days d
    WHERE feed_date >= DATE '2025-03-24' AND NOT EXISTS (
        SELECT * FROM staged_files f
        WHERE f.feed_id = d.feed_id AND file_name = 'trains_' || feed_date || '.json'
          AND written_at > TIMESTAMPTZ '2025-03-17 13:00:00+00')
), loadable AS (
    SELECT feed_id, feed_date AS file_date, json_extract(item, '$[*]') AS documents
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS item FROM $fetch_outcomes)
    WHERE outcome = 'landed' AND json_type(item) = 'ARRAY'
      AND len([text for text in json_extract_string(item, '$[*].departureDate')
               if text IS DISTINCT FROM try_cast(text AS DATE)::VARCHAR]) = 0
), earlier AS (
    WITH payloads AS $journey_files SELECT * FROM $payload_stations
), later AS (
    WITH payloads AS (
        SELECT * FROM $journey_files ANTI JOIN loadable USING (feed_id, file_date)
        UNION ALL
        SELECT * FROM loadable
    )
    SELECT * FROM $payload_stations
)
SELECT later.*, earlier.stop_count AS previous_count
FROM later LEFT JOIN earlier USING (station_code)
