-- What each distinct poll with a measured row says about its journey.
WITH measured AS (
    SELECT DISTINCT departure_date, train_number, fetched_at, len(timetable_rows) AS row_count,
           place, stop, coalesce(stop.difference_minutes, 0) AS delay
    FROM (SELECT *, unnest(timetable_rows) AS stop, generate_subscripts(timetable_rows, 1) AS place
          FROM journeys)
    WHERE departure_date IS NOT NULL AND stop.actual_time <> ''
), marked AS (
    SELECT *, delay > greatest(0, max(delay) OVER (
        PARTITION BY departure_date, train_number, fetched_at ORDER BY place
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS is_record
    FROM measured
)
SELECT departure_date, train_number, fetched_at,
       max(place) AS reached,
       max(place) < max(row_count) AS is_running,
       greatest(0, max(delay)) AS max_delay_minutes,
       coalesce(last(stop.station_code ORDER BY place) FILTER (is_record), '')
           AS worst_station_code,
       last(stop.causes[1] ORDER BY place) FILTER (is_record AND len(stop.causes) > 0) AS blamed,
       last(stop ORDER BY place) AS last_measured
FROM marked
GROUP BY ALL
