-- A month replaces the stored row unless that is an outcome and the month brings only forecasts.
WITH batches AS (
    SELECT train_number, departure_date, station_code, stop_type,
           date_trunc('month', timezone('UTC', ingested_at))::DATE AS batch,
           bool_or(actual_time IS NOT NULL) AS has_outcome
    FROM stop_events
    GROUP BY ALL
), winning AS (
    SELECT *
    FROM batches
    QUALIFY has_outcome = bool_or(has_outcome) OVER (
        PARTITION BY train_number, departure_date, station_code, stop_type ORDER BY batch)
)
SELECT train_number, departure_date, station_code, stop_type, actual_time, difference_minutes,
       CASE WHEN actual_time IS NOT NULL THEN difference_minutes > 3 END AS is_late,
       ingested_at,
       min(batch) AS first_batch,
       (count(*) - 1)::INT AS updates
FROM $stops JOIN winning USING (train_number, departure_date, station_code, stop_type)
GROUP BY ALL
