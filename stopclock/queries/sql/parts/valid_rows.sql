-- The archive's rows that name a day and a station, with their header as one value.
SELECT *, (operator_code, train_type, train_category, commuter_line_id, timetable_type,
           train_cancelled) AS header
FROM stop_events
WHERE departure_date IS NOT NULL AND station_code IS NOT NULL
