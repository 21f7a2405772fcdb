SELECT departure_date,
       (row_number() OVER (ORDER BY departure_date))::INT AS day_rank,
       total_trains, punctuality_pct, avg_delay_minutes,
       punctuality_pct >= 90 AS meets_target,
       100 * sum(on_time_stops) OVER seven_days / sum(total_stops) OVER seven_days AS week_pct
FROM $gold_daily
WINDOW seven_days AS (
    ORDER BY departure_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
