WITH flat AS (
    SELECT *, generate_subscripts(timetable_rows, 1) - 1 AS stop_seq, unnest(timetable_rows) AS stop
    FROM journeys
    UNION ALL
    SELECT *, NULL, NULL FROM journeys WHERE coalesce(len(timetable_rows), 0) = 0
)
SELECT train_number, try_cast(departure_date AS DATE) AS departure_date, fetched_at,
       stop_seq::INT AS stop_seq,
       operator_code, train_type, train_category, commuter_line_id, train_cancelled, timetable_type,
       stop.station_code, stop.station_uic_code, stop.country_code, stop.stop_type,
       stop.train_stopping, stop.commercial_stop, stop.commercial_track, stop.cancelled,
       CASE WHEN stop.scheduled_time SIMILAR TO '[0-9-]{10}T[0-9:]{8}(\.\d+)?(Z|[+-][0-9:]+)'
           THEN try_cast(stop.scheduled_time AS TIMESTAMPTZ) END AS scheduled_time,
       CASE WHEN stop.actual_time SIMILAR TO '[0-9-]{10}T[0-9:]{8}(\.\d+)?(Z|[+-][0-9:]+)'
           THEN try_cast(stop.actual_time AS TIMESTAMPTZ) END AS actual_time,
       stop.difference_minutes,
       len(stop.causes)::INT AS cause_count
FROM flat
WHERE departure_date IS NULL OR try_cast(departure_date AS DATE)::VARCHAR = departure_date
