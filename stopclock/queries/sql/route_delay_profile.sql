WITH observed AS (
    SELECT *, delay > 0 AND row_number() OVER (
        PARTITION BY train_number, departure_date ORDER BY delay DESC, place) = 1 AS is_peak
    FROM $journey_rows
    WHERE stop_type = 'ARRIVAL' AND delay IS NOT NULL
)
SELECT origin, destination, station_code,
       count(*) AS observations,
       avg(stop_seq) AS avg_stop_seq,
       avg(delay) AS mean_delay_minutes,
       count(*) FILTER (is_peak) AS peaks
FROM observed
GROUP BY ALL
