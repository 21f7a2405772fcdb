WITH keyed AS (
    SELECT *, count(DISTINCT stop_seq) OVER (
        PARTITION BY departure_date, train_number, station_code, stop_type, ingested_at) AS visits
    FROM stop_events
    WHERE departure_date IS NOT NULL AND station_code IS NOT NULL AND stop_type IS NOT NULL
), stops AS (
    SELECT departure_date, train_number, station_code, stop_type,
           count(*) AS copies,
           count(DISTINCT keyed) AS versions,
           count(DISTINCT ingested_at) AS loads,
           max(visits) AS visits,
           count(DISTINCT difference_minutes) FILTER (actual_time IS NOT NULL) AS delays
    FROM keyed
    GROUP BY ALL
)
SELECT departure_date, bronze_rows,
       (bronze_rows - coalesce(sum(copies), 0))::BIGINT AS invalid_rows,
       coalesce(sum(copies - versions), 0)::BIGINT AS repeated_rows,
       coalesce(sum(versions - 1), 0)::BIGINT AS superseded_rows,
       count(copies) AS fact_rows,
       count(*) FILTER (loads > 1) AS reloaded_stops,
       count(*) FILTER (visits > 1) AS revisited_stops,
       count(*) FILTER (delays > 1) AS disputed_stops
FROM (SELECT departure_date, count(*) AS bronze_rows FROM stop_events GROUP BY ALL)
LEFT JOIN stops USING (departure_date)
GROUP BY departure_date, bronze_rows
