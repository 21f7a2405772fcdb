SELECT isodow(departure_date)::INT AS day_of_week, day_name, is_weekend,
       sum(total_trains)::BIGINT AS total_trains,
       avg(punctuality_pct) AS avg_punctuality
FROM $gold_daily
GROUP BY ALL
