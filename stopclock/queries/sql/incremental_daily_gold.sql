WITH loads AS (
    SELECT *, ingested_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AS is_new FROM stop_events
), earlier AS (
    WITH stop_events AS (SELECT * FROM loads WHERE NOT is_new)
    SELECT departure_date, punctuality_pct AS previous_pct FROM $gold_daily
)
SELECT departure_date, total_trains, total_stops, punctuality_pct, previous_pct, refreshed
FROM $gold_daily
LEFT JOIN earlier USING (departure_date)
JOIN (SELECT departure_date, bool_or(is_new) AS refreshed FROM loads GROUP BY ALL)
    USING (departure_date)
