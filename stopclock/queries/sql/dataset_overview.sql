SELECT count(DISTINCT departure_date) AS day_count,
       count(DISTINCT (train_number, departure_date)) AS journey_count,
       count(*) AS stop_count,
       min(departure_date) AS first_date,
       max(departure_date) AS last_date,
       (20 * sum(difference_minutes) FILTER (difference_minutes > 0)
           // count(*) FILTER (difference_minutes > 0) + 1) // 2 / 10 AS avg_delay_minutes
FROM $stops
WHERE actual_time IS NOT NULL
