WITH reported AS (
    SELECT train_number, station_code, actual_time, max(difference_minutes) AS delay
    FROM stop_events
    WHERE stop_type = 'ARRIVAL' AND commercial_stop AND NOT cancelled
      AND station_code IS NOT NULL AND actual_time IS NOT NULL
    GROUP BY ALL
)
SELECT station_code, to_timestamp(floor(epoch(actual_time) / 3600) * 3600) AS window_start,
       station_name,
       count(*) AS arrivals,
       count(*) FILTER (delay > 3) AS late_arrivals,
       max(delay) AS max_delay_minutes
FROM reported LEFT JOIN $home_stations USING (station_code)
GROUP BY ALL
