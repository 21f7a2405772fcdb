WITH valid AS $valid_rows,
journeys_checked AS (
    SELECT departure_date, train_number,
           count(DISTINCT (station_code, stop_type)) AS stop_count,
           count(DISTINCT station_code) FILTER (stop_type IS NULL) AS keyless,
           count(DISTINCT (station_code, stop_type))
               FILTER (stop_type NOT IN ('ARRIVAL', 'DEPARTURE')) AS mistyped,
           count(DISTINCT header) AS headers
    FROM valid
    GROUP BY ALL
)
SELECT departure_date,
       sum(stop_count)::BIGINT AS stops,
       sum(keyless)::BIGINT AS null_keys,
       sum(mistyped)::BIGINT AS bad_types,
       count(*) FILTER (headers > 1) AS header_conflicts,
       null_keys + bad_types + header_conflicts = 0 AS published,
       if(published, stops, 0) AS stored_stops
FROM journeys_checked
GROUP BY departure_date
