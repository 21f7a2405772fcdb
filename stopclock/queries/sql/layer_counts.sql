SELECT 'staged_files' AS layer, count(*) AS row_count
FROM staged_files
WHERE starts_with(file_name, 'trains_') AND ends_with(file_name, '.json')
UNION ALL SELECT 'raw_stops', count(*) FROM $stops
UNION ALL SELECT 'raw_trains', count(DISTINCT (train_number, departure_date)) FROM $valid_rows
UNION ALL SELECT 'silver_stops', count(*) FROM $stops
UNION ALL SELECT 'gold_stations', count(*) FROM $gold_stations
UNION ALL SELECT 'gold_days', count(*) FROM $gold_daily
