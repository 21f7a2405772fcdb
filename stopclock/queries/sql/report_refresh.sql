WITH arrivals AS (
    SELECT *, difference_minutes <= 3 AS on_time FROM $arrivals WHERE commercial_stop
), eligible AS (
    SELECT * FROM $gold_stations WHERE stop_count >= 50
), totals (dataset, row_count, arrivals, on_time_arrivals) AS (
    SELECT 'daily', count(DISTINCT departure_date), count(*), count_if(on_time) FROM arrivals
    UNION ALL
    SELECT 'weekday', count(DISTINCT isodow(departure_date)), count(*), count_if(on_time)
    FROM arrivals
    UNION ALL
    SELECT 'station_daily', count(DISTINCT (station_code, departure_date)), count(*),
           count_if(on_time)
    FROM arrivals
    UNION ALL
    SELECT 'stations', count(*), sum(stop_count), sum(on_time_count) FROM eligible
    UNION ALL
    SELECT 'map', count(*), sum(stop_count), sum(on_time_count)
    FROM eligible
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    UNION ALL
    SELECT 'best', count(*), sum(stop_count), sum(on_time_count)
    FROM (SELECT * FROM eligible ORDER BY punctuality_pct DESC, station_code LIMIT 10)
    UNION ALL
    SELECT 'worst', count(*), sum(stop_count), sum(on_time_count)
    FROM (SELECT * FROM eligible ORDER BY punctuality_pct, station_code LIMIT 10)
)
SELECT dataset, row_count, coalesce(arrivals, 0)::BIGINT AS arrivals,
       coalesce(on_time_arrivals, 0)::BIGINT AS on_time_arrivals
FROM totals
