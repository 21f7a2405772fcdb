-- Each journey's rows in route order, with its ends and the delay that was measured.
SELECT *,
       CASE WHEN actual_time IS NOT NULL THEN difference_minutes END AS delay,
       first_value(station_code) OVER journey AS origin,
       last_value(station_code) OVER journey AS destination,
       row_number() OVER journey AS place,
       count(*) OVER journey AS row_count
FROM $latest_loads
WHERE station_code IS NOT NULL AND stop_seq IS NOT NULL
WINDOW journey AS (PARTITION BY train_number, departure_date ORDER BY stop_seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
