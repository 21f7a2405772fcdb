-- A full rebuild as of each month.
WITH loads AS (
    SELECT *, date_trunc('month', timezone('UTC', ingested_at))::DATE AS load_month FROM stop_events
), arrivals AS (
    SELECT *
    FROM (SELECT DISTINCT load_month AS batch_month FROM loads)
    JOIN loads ON load_month <= batch_month
    WHERE stop_type = 'ARRIVAL' AND actual_time IS NOT NULL
      AND departure_date IS NOT NULL AND station_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY batch_month, train_number, departure_date, station_code
        ORDER BY ingested_at DESC, stop_seq DESC NULLS LAST) = 1
)
SELECT batch_month, station_code,
       count(*) AS stop_count,
       (2000 * count(*) FILTER (difference_minutes <= 3) + count(*)) // (2 * count(*)) / 10
           AS punctuality_pct,
       median(difference_minutes::DOUBLE) AS median_delay_minutes,
       max(difference_minutes) AS max_delay_minutes
FROM arrivals
WHERE commercial_stop AND NOT cancelled
GROUP BY ALL
HAVING count(*) >= 10
