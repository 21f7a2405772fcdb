WITH readings AS (
    SELECT *
    FROM weather_readings
    WHERE isfinite(temperature_c) AND isfinite(precipitation_mm)
    QUALIFY row_number() OVER (PARTITION BY station_code, observed_at ORDER BY sensor_id) = 1
)
SELECT a.station_code,
       CASE WHEN observed_at IS NULL OR actual_time > observed_at + INTERVAL 6 HOURS THEN 'unknown'
            WHEN temperature_c < 0 THEN if(precipitation_mm > 0, 'snowfall', 'frost')
            ELSE if(precipitation_mm > 0, 'rain', 'dry') END AS weather,
       count(*) AS arrivals,
       (2000 * count(*) FILTER (difference_minutes <= 3) + count(*)) // (2 * count(*)) / 10
           AS punctuality_pct,
       (20 * sum(difference_minutes) FILTER (difference_minutes > 0)
           // count(*) FILTER (difference_minutes > 0) + 1) // 2 / 10 AS avg_delay_minutes
FROM $served_arrivals a
ASOF LEFT JOIN readings r ON a.station_code = r.station_code AND actual_time >= observed_at
GROUP BY ALL
