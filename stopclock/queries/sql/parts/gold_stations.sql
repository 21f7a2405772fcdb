-- Punctuality and delay per station.
SELECT station_code, station_name, latitude, longitude,
       count(*) AS stop_count,
       count(*) FILTER (difference_minutes <= 3) AS on_time_count,
       count(*) FILTER (difference_minutes > 3) AS late_count,
       (2000 * count(*) FILTER (difference_minutes <= 3) + count(*)) // (2 * count(*)) / 10
           AS punctuality_pct,
       (20 * sum(difference_minutes) FILTER (difference_minutes > 0)
           // count(*) FILTER (difference_minutes > 0) + 1) // 2 / 10 AS avg_delay_minutes,
       max(difference_minutes) AS max_delay_minutes,
       median(difference_minutes::DOUBLE) AS median_delay_minutes
FROM $served_arrivals LEFT JOIN $home_stations USING (station_code)
GROUP BY ALL
HAVING count(*) >= 10
