-- The worst weather of each station and local day.
SELECT station_code, timezone('Europe/Helsinki', observed_at)::DATE AS departure_date,
       min(temperature_c) FILTER (isfinite(temperature_c)) AS temperature,
       max(precipitation_mm) FILTER (isfinite(precipitation_mm)) AS precipitation,
       max(snow_depth_cm) FILTER (isfinite(snow_depth_cm)) AS snow
FROM weather_readings
GROUP BY ALL
