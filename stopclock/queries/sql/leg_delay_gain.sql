SELECT from_station, to_station,
       count(*) AS legs,
       count(*) FILTER (gain > 0) AS losing_legs,
       count(*) FILTER (gain < 0) AS recovering_legs,
       avg(gain) AS mean_gain_minutes,
       max(gain) AS max_gain_minutes,
       median(run_seconds) AS median_run_seconds
FROM (SELECT *, arrival_delay::BIGINT - departure_delay AS gain FROM $legs)
WHERE gain IS NOT NULL
GROUP BY ALL
