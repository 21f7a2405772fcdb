WITH readings AS (
    SELECT train_number, station_code,
           floor(epoch(timezone('Europe/Helsinki', actual_time)) - epoch(departure_date)) AS clock
    FROM $served_arrivals
)
SELECT train_number, station_code,
       count(*) AS day_count,
       quantile_cont(clock, 0.1) AS p10_seconds,
       quantile_cont(clock, 0.5) AS median_seconds,
       quantile_cont(clock, 0.9) AS p90_seconds
FROM readings
GROUP BY ALL
HAVING count(*) >= 10
