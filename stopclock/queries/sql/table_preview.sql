WITH facts AS (
    SELECT *, train_number || '_' || departure_date AS train_key,
           train_key || '_' || station_code || '_' || stop_type AS stop_id
    FROM $stops
), layers AS (
    SELECT 'bronze' AS layer, * FROM stop_events
    UNION ALL BY NAME
    SELECT 'raw' AS layer, * FROM facts
    UNION ALL BY NAME
    SELECT 'silver' AS layer, *,
           CASE WHEN actual_time IS NOT NULL THEN difference_minutes > 3 END AS is_late
    FROM facts
), newest AS (
    SELECT * FROM layers QUALIFY departure_date = max(departure_date) OVER (PARTITION BY layer)
)
SELECT layer, departure_date, train_number, scheduled_time, station_code, stop_type, actual_time,
       difference_minutes, cancelled, stop_id, train_key, is_late
FROM newest
QUALIFY row_number() OVER (
    PARTITION BY layer
    ORDER BY train_number, scheduled_time, station_code, stop_type, actual_time, difference_minutes,
             cancelled) <= 8
