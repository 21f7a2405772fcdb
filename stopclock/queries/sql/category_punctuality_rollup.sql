SELECT (3 - grouping(train_category) - grouping(train_type) - grouping(stat_month))::INT AS level,
       train_category, train_type, stat_month,
       count(*) AS arrivals,
       count(DISTINCT (train_number, departure_date)) AS journey_count,
       (2000 * count(*) FILTER (difference_minutes <= 3) + count(*)) // (2 * count(*)) / 10
           AS punctuality_pct,
       (20 * sum(difference_minutes) FILTER (difference_minutes > 0)
           // count(*) FILTER (difference_minutes > 0) + 1) // 2 / 10 AS avg_delay_minutes
FROM (SELECT *, date_trunc('month', departure_date)::DATE AS stat_month FROM $arrivals)
WHERE commercial_stop
GROUP BY ROLLUP (train_category, train_type, stat_month)
HAVING count(*) > 0
