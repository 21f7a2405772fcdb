WITH ends AS (
    SELECT train_number, departure_date, last(delay ORDER BY place) AS final_delay
    FROM $journey_rows
    WHERE stop_type = 'ARRIVAL' AND delay IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY train_number ORDER BY departure_date DESC)
               - row_number() OVER (
                   PARTITION BY train_number, final_delay > 3 ORDER BY departure_date DESC)
               AS punctual_since
    FROM ends
)
SELECT train_number,
       min(departure_date) AS first_date,
       max(departure_date) AS last_date,
       count(*) AS journey_count,
       max(final_delay) AS max_delay_minutes,
       punctual_since = 0 AS is_ongoing
FROM numbered
WHERE final_delay > 3
GROUP BY train_number, punctual_since
HAVING count(*) >= 3
