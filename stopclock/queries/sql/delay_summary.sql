SELECT threshold_minutes::INT AS threshold_minutes,
       count(delay) AS arrivals,
       100 * avg((delay > threshold_minutes)::INT) AS late_pct,
       quantile_cont(delay, 0.5) AS median_minutes,
       quantile_cont(delay, 0.95) AS p95_minutes
FROM range(1, 11) thresholds (threshold_minutes)
LEFT JOIN (SELECT difference_minutes::DOUBLE AS delay FROM $arrivals) ON delay BETWEEN -15 AND 90
GROUP BY ALL
