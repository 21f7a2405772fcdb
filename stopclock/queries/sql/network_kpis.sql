SELECT avg(punctuality_pct) AS avg_punctuality_pct,
       avg(punctuality_pct) - 90 AS gap_to_target,
       avg(avg_delay_minutes) AS avg_delay_minutes,
       coalesce(sum(total_trains), 0)::BIGINT AS total_trains,
       count(*) AS day_count
FROM $gold_daily
