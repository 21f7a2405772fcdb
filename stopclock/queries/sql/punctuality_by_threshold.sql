SELECT departure_date, threshold_minutes::INT AS threshold_minutes,
       count(*) AS total_stops,
       (2000 * count(*) FILTER (difference_minutes <= threshold_minutes) + count(*))
           // (2 * count(*)) / 10 AS punctuality_pct
FROM (SELECT *, unnest(range(1, 11)) AS threshold_minutes FROM $arrivals WHERE commercial_stop)
GROUP BY ALL
