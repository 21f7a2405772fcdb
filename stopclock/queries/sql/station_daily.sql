SELECT station_code, departure_date,
       count(*) AS stops,
       (2000 * count(*) FILTER (difference_minutes <= 3) + count(*)) // (2 * count(*)) / 10
           AS punctuality_pct,
       (20 * sum(difference_minutes) FILTER (difference_minutes > 0)
           // count(*) FILTER (difference_minutes > 0) + 1) // 2 / 10 AS avg_delay_minutes
FROM $arrivals
WHERE commercial_stop
GROUP BY ALL
