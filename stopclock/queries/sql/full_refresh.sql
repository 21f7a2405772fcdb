WITH wanted AS $feed_days,
payloads AS (
    SELECT feed_id, feed_date AS file_date,
           CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS documents
    FROM $fetch_outcomes
    WHERE outcome = 'landed'
), arrivals AS (
    SELECT *
    FROM $document_rows
    WHERE stop_type = 'ARRIVAL' AND actual_time IS NOT NULL AND train_number IS NOT NULL
      AND departure_date IS NOT NULL AND station_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY train_number, departure_date, station_code
        ORDER BY feed_id DESC, file_date DESC, journey_seq DESC, stop_seq DESC) = 1
)
SELECT departure_date,
       count(DISTINCT train_number) AS total_trains,
       count(*) AS total_stops,
       count(*) FILTER (difference_minutes <= 3) AS on_time_stops,
       count(*) FILTER (difference_minutes > 3) AS late_stops,
       (2000 * count(*) FILTER (difference_minutes <= 3) + count(*)) // (2 * count(*)) / 10
           AS punctuality_pct
FROM arrivals
WHERE commercial_stop
GROUP BY ALL
