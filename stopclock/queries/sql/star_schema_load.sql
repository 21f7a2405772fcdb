WITH valid AS $valid_rows
SELECT 'dim_stations' AS table_name, count(*) AS row_count,
       NULL::DATE AS first_date, NULL::DATE AS last_date
FROM $home_stations
UNION ALL
SELECT 'dim_trains', count(DISTINCT (train_number, departure_date)),
       min(departure_date), max(departure_date)
FROM valid
UNION ALL
SELECT 'dim_date', count(DISTINCT departure_date), min(departure_date), max(departure_date)
FROM valid
UNION ALL
SELECT 'fact_train_stops', count(*), min(departure_date), max(departure_date) FROM $stops
UNION ALL
SELECT 'rejected_stops', count(*), min(departure_date), max(departure_date)
FROM valid
WHERE stop_type IS NULL
