WITH late AS (
    SELECT origin, destination,
           first(station_code ORDER BY place) FILTER (delay > 3) AS onset_station,
           last(delay ORDER BY place) FILTER (delay IS NOT NULL) AS last_delay
    FROM $journey_rows
    GROUP BY train_number, departure_date, origin, destination
    HAVING max(delay) > 3
)
SELECT origin, destination, onset_station,
       count(*) AS late_journeys,
       count(*) FILTER (last_delay <= 3) AS recovered,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY origin, destination) AS share_pct,
       (row_number() OVER (
           PARTITION BY origin, destination ORDER BY count(*) DESC, onset_station))::INT
           AS onset_rank
FROM late
GROUP BY origin, destination, onset_station
