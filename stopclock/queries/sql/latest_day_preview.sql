SELECT train_number, departure_date, train_type, train_category, operator_code, train_cancelled,
       coalesce(len(timetable_rows), 0)::INT AS total_stops,
       coalesce([stop.station_code FOR stop IN timetable_rows[:2]], []) AS first_stations,
       count(*) OVER () AS day_journeys
FROM $latest_polls
WHERE departure_date = (SELECT max(departure_date)
                        FROM journeys
                        WHERE try_cast(departure_date AS DATE)::VARCHAR = departure_date)
