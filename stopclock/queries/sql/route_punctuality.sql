WITH ends AS (
    SELECT origin, destination,
           stop_type = 'ARRIVAL' AND actual_time IS NOT NULL AS has_arrived,
           if(has_arrived, delay, NULL) AS difference_minutes
    FROM $journey_rows
    WHERE place = row_count AND row_count >= 2
)
SELECT origin, destination,
       count(*) AS journey_count,
       count(*) FILTER (has_arrived) AS arrived,
       (2000 * count(*) FILTER (difference_minutes <= 3) // nullif(arrived, 0) + 1) // 2 / 10
           AS punctuality_pct,
       (20 * sum(difference_minutes) FILTER (difference_minutes > 0)
           // count(*) FILTER (difference_minutes > 0) + 1) // 2 / 10 AS avg_delay_minutes,
       median(difference_minutes::DOUBLE) AS median_delay_minutes
FROM ends
GROUP BY origin, destination
