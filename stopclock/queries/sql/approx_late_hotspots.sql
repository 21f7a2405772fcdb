WITH spots AS (
    SELECT station_code, commercial_track,
           hour(timezone('Europe/Helsinki', actual_time))::INT AS local_hour,
           count(*) AS late_estimate
    FROM $served_arrivals
    WHERE difference_minutes > 3
    GROUP BY ALL
)
SELECT (row_number() OVER (
           ORDER BY late_estimate DESC, station_code, commercial_track NULLS FIRST, local_hour
       ))::INT AS place,
       *,
       (sum(late_estimate) OVER ())::BIGINT AS total_late
FROM spots
QUALIFY place <= 50
