WITH days AS (
    SELECT station_code, departure_date,
           count(*) FILTER (difference_minutes > 3) / count(*) AS late_share
    FROM $served_arrivals
    GROUP BY ALL
)
SELECT station_code,
       count(*) AS day_count,
       CASE WHEN count(DISTINCT temperature) > 1
             AND count(DISTINCT late_share) FILTER (temperature IS NOT NULL) > 1
            THEN corr(late_share, temperature) END AS corr_temperature,
       CASE WHEN count(DISTINCT precipitation) > 1
             AND count(DISTINCT late_share) FILTER (precipitation IS NOT NULL) > 1
            THEN corr(late_share, precipitation) END AS corr_precipitation,
       CASE WHEN count(DISTINCT snow) > 1
             AND count(DISTINCT late_share) FILTER (snow IS NOT NULL) > 1
            THEN corr(late_share, snow) END AS corr_snow
FROM days JOIN $daily_weather USING (station_code, departure_date)
GROUP BY station_code
HAVING count(*) >= 10
