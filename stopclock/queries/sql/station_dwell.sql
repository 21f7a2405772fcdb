WITH route AS (SELECT * FROM $journey_rows WHERE commercial_stop),
calls AS (
    SELECT station_code,
           (epoch_us(d.scheduled_time) - epoch_us(a.scheduled_time)) / 1e6 AS planned,
           (epoch_us(d.actual_time) - epoch_us(a.actual_time)) / 1e6 AS actual
    FROM route a JOIN route d USING (train_number, departure_date, station_code)
    WHERE d.place = a.place + 1 AND a.stop_type = 'ARRIVAL' AND d.stop_type = 'DEPARTURE'
)
SELECT station_code,
       count(*) AS calls,
       avg(planned) AS mean_planned_seconds,
       avg(actual) AS mean_actual_seconds,
       median(actual) AS median_actual_seconds,
       count(*) FILTER (actual - planned > 60) AS overstays
FROM calls
WHERE planned IS NOT NULL AND actual IS NOT NULL
GROUP BY ALL
