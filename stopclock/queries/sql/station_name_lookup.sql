SELECT DISTINCT station_code,
       stop_count IS NOT NULL AS in_gold,
       coalesce(station_name, station_code) AS display_name
FROM (SELECT unnest(timetable_rows).station_code AS station_code FROM journeys)
LEFT JOIN $gold_stations USING (station_code)
WHERE station_code IS NOT NULL
