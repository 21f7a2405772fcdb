WITH hours AS (
    SELECT station_code,
           isodow(timezone('Europe/Helsinki', actual_time)) >= 6 AS is_weekend,
           hour(timezone('Europe/Helsinki', actual_time))::INT AS local_hour,
           count(*) FILTER (stop_type = 'ARRIVAL') AS arrivals,
           count(*) FILTER (stop_type = 'DEPARTURE') AS departures,
           count(*) FILTER (stop_type = 'ARRIVAL' AND difference_minutes > 3) AS late_arrivals
    FROM $stops
    WHERE stop_type IN ('ARRIVAL', 'DEPARTURE') AND actual_time IS NOT NULL
      AND commercial_stop AND NOT cancelled
    GROUP BY ALL
)
SELECT *, 100 * (arrivals + departures)
    / sum(arrivals + departures) OVER (PARTITION BY station_code, is_weekend) AS share_pct
FROM hours
