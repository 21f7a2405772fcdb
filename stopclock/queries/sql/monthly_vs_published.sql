WITH computed AS (
    SELECT date_trunc('month', departure_date)::DATE AS stat_month, train_category,
           count(*) AS arrival_count,
           (2000 * count(*) FILTER (difference_minutes <= 3) + count(*)) // (2 * count(*)) / 10
               AS punctuality_pct
    FROM $arrivals
    WHERE commercial_stop AND train_category IS NOT NULL
    GROUP BY ALL
), published AS (
    SELECT stat_month, train_category, last(published_pct ORDER BY published_on) AS published_pct
    FROM published_stats
    GROUP BY ALL
)
SELECT stat_month, train_category, coalesce(arrival_count, 0) AS arrivals, punctuality_pct,
       published_pct, punctuality_pct - published_pct AS gap_points
FROM computed FULL JOIN published USING (stat_month, train_category)
