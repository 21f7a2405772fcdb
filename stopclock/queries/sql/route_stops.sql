WITH calls AS (
    SELECT *,
       CASE WHEN stop.scheduled_time SIMILAR TO '[0-9-]{10}T[0-9:]{8}(\.\d+)?(Z|[+-][0-9:]+)'
           THEN try_cast(stop.scheduled_time AS TIMESTAMPTZ) END AS due,
       CASE WHEN stop.actual_time SIMILAR TO '[0-9-]{10}T[0-9:]{8}(\.\d+)?(Z|[+-][0-9:]+)'
           THEN try_cast(stop.actual_time AS TIMESTAMPTZ) END AS passed
    FROM $route_calls
)
SELECT departure_date, train_number, stop_seq, station_code,
       coalesce(if(country_code = 'FI', station_name, NULL), station_code) AS station_name,
       latitude AS lat, longitude AS lon,
       strftime(timezone('Europe/Helsinki', due), '%H:%M') AS scheduled,
       strftime(timezone('Europe/Helsinki', passed), '%H:%M') AS actual,
       coalesce(stop.difference_minutes, 0) AS delay_minutes,
       actual IS NOT NULL AS is_past,
       CASE WHEN NOT is_past THEN 'upcoming'
            WHEN delay_minutes <= 0 THEN 'on_time'
            WHEN delay_minutes <= 9 THEN 'minor'
            ELSE 'major' END AS delay_band,
       if(is_past, actual || ' (' || if(delay_minutes > 0, '+', '') || delay_minutes || ' min)',
          scheduled) AS time_text
FROM calls
