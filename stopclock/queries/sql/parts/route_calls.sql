-- The first passenger row of each long-distance journey at each station with coordinates.
SELECT departure_date, train_number, stop_seq::INT AS stop_seq, stop, s.*
FROM (SELECT *, unnest(timetable_rows) AS stop,
             generate_subscripts(timetable_rows, 1) - 1 AS stop_seq
      FROM $latest_polls
      WHERE train_type IN ('IC', 'S', 'P', 'MUS', 'AE'))
JOIN stations s ON s.station_code = stop.station_code
WHERE stop.commercial_stop AND latitude <> 0 AND longitude <> 0
QUALIFY row_number() OVER (
    PARTITION BY departure_date, train_number, s.station_code ORDER BY stop_seq) = 1
