SELECT station_code,
       (row_number() OVER (ORDER BY punctuality_pct DESC, station_code))::INT AS map_rank,
       station_name, latitude, longitude, stop_count, punctuality_pct, avg_delay_minutes,
       max_delay_minutes
FROM $gold_stations
WHERE stop_count >= 50 AND latitude IS NOT NULL AND longitude IS NOT NULL
