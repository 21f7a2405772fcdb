-- The served arrivals of each gold station in a relation named payloads.
WITH arrivals AS (
    SELECT *
    FROM $document_rows
    WHERE stop_type = 'ARRIVAL' AND actual_time IS NOT NULL AND train_number IS NOT NULL
      AND departure_date IS NOT NULL AND station_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY train_number, departure_date, station_code
        ORDER BY feed_id DESC, file_date DESC, journey_seq DESC, stop_seq DESC) = 1
)
SELECT station_code, count(*) AS stop_count,
       count(*) FILTER (difference_minutes <= 3) AS on_time_count
FROM arrivals
WHERE commercial_stop AND NOT cancelled
GROUP BY ALL
HAVING count(*) >= 10
