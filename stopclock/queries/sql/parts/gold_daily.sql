-- Punctuality and delay per departure date.
SELECT departure_date,
       dayname(departure_date) AS day_name,
       isodow(departure_date) >= 6 AS is_weekend,
       count(DISTINCT train_number) AS total_trains,
       count(*) AS total_stops,
       count(*) FILTER (difference_minutes <= 3) AS on_time_stops,
       count(*) FILTER (difference_minutes > 3) AS late_stops,
       count(*) FILTER (cancelled) AS cancelled_stops,
       (2000 * count(*) FILTER (difference_minutes <= 3) + count(*)) // (2 * count(*)) / 10
           AS punctuality_pct,
       (20 * sum(difference_minutes) FILTER (difference_minutes > 0)
           // count(*) FILTER (difference_minutes > 0) + 1) // 2 / 10 AS avg_delay_minutes
FROM $arrivals
WHERE commercial_stop
GROUP BY departure_date
