SELECT isodow(departure_date)::INT AS day_of_week, day_name,
       ['Maanantai', 'Tiistai', 'Keskiviikko', 'Torstai', 'Perjantai', 'Lauantai', 'Sunnuntai']
           [isodow(departure_date)] AS label,
       is_weekend,
       sum(total_trains)::BIGINT AS total_trains,
       (2 * sum((punctuality_pct * 10)::BIGINT) // count(*) + 1) // 2 / 10 AS avg_punctuality,
       (20 * sum((avg_delay_minutes * 10)::BIGINT) // count(avg_delay_minutes) + 1) // 2 / 100
           AS avg_delay
FROM $gold_daily
GROUP BY ALL
