WITH names AS $home_stations,
plans AS (
    SELECT train_number, train_type,
           timetable_rows[1].station_code AS first_code,
           timetable_rows[-1].station_code AS last_code,
           timetable_rows[-1].scheduled_time AS due_text,
           CASE WHEN due_text SIMILAR TO '[0-9-]{10}T[0-9:]{8}(\.\d+)?(Z|[+-][0-9:]+)'
           THEN try_cast(due_text AS TIMESTAMPTZ) END AS due
    FROM $latest_polls
    WHERE departure_date = '2025-03-31'
)
SELECT train_number, concat(train_type, train_number) AS label, speed,
       coalesce(o.station_name, first_code, '') AS origin,
       coalesce(d.station_name, last_code, '') AS destination,
       coalesce(strftime(timezone('Europe/Helsinki', due), '%H:%M'), '') AS arrival,
       lat, lon
FROM $latest_reports
LEFT JOIN plans USING (train_number)
LEFT JOIN names o ON o.station_code = first_code
LEFT JOIN names d ON d.station_code = last_code
WHERE lat IS NOT NULL AND lon IS NOT NULL
