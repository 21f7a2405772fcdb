SELECT departure_date, train_number,
       concat(train_type, train_number) AS label,
       coalesce(timetable_rows[1].station_code, '') AS origin_code,
       coalesce(timetable_rows[-1].station_code, '') AS destination_code,
       max_delay_minutes, worst_station_code,
       coalesce(last_measured.difference_minutes, 0) AS current_delay_minutes,
       coalesce(timetable_rows[reached + 1].station_code, '') AS next_station_code
FROM $latest_polls JOIN $poll_states USING (departure_date, train_number, fetched_at)
WHERE is_running
