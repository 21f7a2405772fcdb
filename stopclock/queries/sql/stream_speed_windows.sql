SELECT to_timestamp((floor(epoch(observed_at) / 300) - steps_back) * 300) AS window_start,
       count(*) AS reports,
       count(DISTINCT train_number) AS trains,
       count(*) FILTER (speed_band = 'slow') AS slow_reports,
       count(*) FILTER (speed_band = 'medium') AS medium_reports,
       count(*) FILTER (speed_band = 'fast') AS fast_reports,
       avg(speed) FILTER (speed > 0) AS avg_moving_speed
FROM (SELECT *, unnest([0, 1, 2]) AS steps_back FROM $reports)
GROUP BY ALL
