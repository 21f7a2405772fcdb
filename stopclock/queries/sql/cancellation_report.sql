WITH latest AS (
    SELECT departure_date,
           first(train_category ORDER BY stop_seq DESC NULLS LAST) AS train_category,
           coalesce(first(train_cancelled ORDER BY stop_seq DESC NULLS LAST), false)
               AS is_cancelled,
           count(*) FILTER (cancelled) AS cancelled_rows,
           count(station_code) AS stops
    FROM $latest_loads
    GROUP BY train_number, departure_date
)
SELECT departure_date, train_category,
       count(*) AS journey_count,
       count(*) FILTER (is_cancelled) AS fully_cancelled,
       count(*) FILTER (NOT is_cancelled AND cancelled_rows > 0) AS partly_cancelled,
       count(*) FILTER (stops = 0) AS without_stops,
       sum(cancelled_rows)::BIGINT AS cancelled_stops
FROM latest
GROUP BY ALL
