WITH polls AS (
    SELECT *
    FROM (SELECT DISTINCT departure_date, train_number, fetched_at FROM journeys)
    LEFT JOIN $poll_states USING (departure_date, train_number, fetched_at)
)
SELECT report_id, r.train_number, observed_at, fetched_at,
       last_measured.station_code AS last_station,
       last_measured.difference_minutes AS delay_minutes
FROM $reports r
LEFT JOIN polls p ON p.train_number = r.train_number AND p.departure_date = r.departure_date
                 AND fetched_at <= observed_at
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY fetched_at DESC) = 1
