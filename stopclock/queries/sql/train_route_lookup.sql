WITH lines AS (
    SELECT train_number, list([latitude, longitude] ORDER BY stop_seq) AS route_line
    FROM $route_calls
    WHERE departure_date = '2025-03-31'
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT train_number, concat(train_type, train_number) AS label, lat, lon, route_line
FROM $latest_reports
LEFT JOIN (SELECT * FROM $latest_polls WHERE departure_date = '2025-03-31') USING (train_number)
LEFT JOIN lines USING (train_number)
WHERE lat IS NOT NULL AND lon IS NOT NULL
