WITH names AS $home_stations
SELECT departure_date, train_number,
       (row_number() OVER (
           PARTITION BY departure_date ORDER BY max_delay_minutes DESC, train_number))::INT
           AS board_rank,
       concat(train_type, train_number) AS label,
       max_delay_minutes, cause,
       coalesce(w.station_name, worst_station_code) AS worst_station,
       coalesce(o.station_name, timetable_rows[1].station_code, '') AS origin,
       coalesce(d.station_name, timetable_rows[-1].station_code, '') AS destination
FROM $disrupted
LEFT JOIN names w ON w.station_code = worst_station_code
LEFT JOIN names o ON o.station_code = timetable_rows[1].station_code
LEFT JOIN names d ON d.station_code = timetable_rows[-1].station_code
