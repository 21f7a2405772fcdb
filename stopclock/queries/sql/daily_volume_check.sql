WITH loaded AS (
    SELECT departure_date, count(DISTINCT train_number) AS train_count FROM $valid_rows GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(departure_date), max(departure_date), INTERVAL 1 DAY))::DATE
        AS departure_date
    FROM loaded
)
SELECT departure_date,
       coalesce(train_count, 0) AS trains,
       median(trains::DOUBLE) OVER (
           ORDER BY departure_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS baseline,
       CASE WHEN trains = 0 THEN 'missing' WHEN trains < baseline / 2 THEN 'low' ELSE 'ok' END
           AS status
FROM calendar LEFT JOIN loaded USING (departure_date)
