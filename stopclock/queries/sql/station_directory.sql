SELECT station_code, station_name,
       station_name || ' (' || station_code || ')' AS label,
       (row_number() OVER (ORDER BY station_name NULLS LAST, station_code))::INT AS name_rank,
       punctuality_pct, median_delay_minutes, max_delay_minutes
FROM $gold_stations
WHERE stop_count >= 50
