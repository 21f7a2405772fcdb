-- The distinct rows of each journey's latest load.
SELECT DISTINCT *
FROM stop_events
WHERE departure_date IS NOT NULL
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY train_number, departure_date)
