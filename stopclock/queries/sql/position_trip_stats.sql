WITH steps AS (
    SELECT *,
           (epoch_us(observed_at) - epoch_us(lag(observed_at) OVER trace)) / 1e6 AS gap,
           if(is_located, lag(lat) OVER fixes, NULL) AS from_lat,
           if(is_located, lag(lon) OVER fixes, NULL) AS from_lon
    FROM $reports
    WHERE departure_date IS NOT NULL
    WINDOW trace AS (PARTITION BY train_number, departure_date ORDER BY observed_at, report_id),
           fixes AS (PARTITION BY train_number, departure_date, is_located
                     ORDER BY observed_at, report_id)
)
SELECT train_number, departure_date,
       count(*) AS reports,
       count(*) FILTER (is_located) AS located_reports,
       min(observed_at) AS first_seen,
       max(observed_at) AS last_seen,
       max(speed) AS max_speed,
       max(gap) AS longest_gap_seconds,
       sum(CASE WHEN from_lat IS NULL THEN 0 ELSE 2 * 6371 * asin(sqrt(
               pow(sin(radians(lat - from_lat) / 2), 2)
               + cos(radians(from_lat)) * cos(radians(lat))
                   * pow(sin(radians(lon - from_lon) / 2), 2))) END) AS distance_km
FROM steps
GROUP BY ALL
