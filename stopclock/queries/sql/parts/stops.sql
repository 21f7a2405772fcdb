-- The row that speaks for each stop.
SELECT *
FROM stop_events
WHERE departure_date IS NOT NULL AND station_code IS NOT NULL AND stop_type IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY train_number, departure_date, station_code, stop_type
    ORDER BY actual_time IS NULL, ingested_at DESC, stop_seq DESC NULLS LAST) = 1
