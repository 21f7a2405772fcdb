WITH paired AS (
    SELECT f.difference_minutes::BIGINT AS forecast, o.difference_minutes AS outcome,
           (epoch_us(f.scheduled_time) - epoch_us(f.ingested_at)) / 6e7 AS lead
    FROM (SELECT DISTINCT * FROM stop_events) f
    JOIN $stops o USING (train_number, departure_date, station_code, stop_type, stop_seq)
    WHERE f.actual_time IS NULL AND o.actual_time IS NOT NULL AND o.ingested_at > f.ingested_at
)
SELECT CASE WHEN lead >= 120 THEN 120 WHEN lead >= 60 THEN 60 WHEN lead >= 30 THEN 30
            WHEN lead >= 15 THEN 15 ELSE 0 END AS lead_minutes,
       count(*) AS forecasts,
       avg(forecast - outcome) AS mean_error_minutes,
       avg(abs(forecast - outcome)) AS mean_absolute_error_minutes,
       count(*) FILTER (outcome > 3) AS late_stops,
       (2000 * count(*) FILTER (outcome > 3 AND forecast > 3) + late_stops)
           // nullif(2 * late_stops, 0) / 10 AS late_foreseen_pct
FROM paired
WHERE lead >= 0 AND forecast IS NOT NULL AND outcome IS NOT NULL
GROUP BY lead_minutes
