WITH states AS $poll_states,
raised AS (
    SELECT departure_date, train_number, threshold_minutes,
           min(fetched_at) AS raised_at,
           arg_min(max_delay_minutes, fetched_at) AS delay_minutes
    FROM states JOIN (VALUES (10), (30)) thresholds (threshold_minutes)
        ON is_running AND max_delay_minutes >= threshold_minutes
    GROUP BY ALL
)
SELECT *, (SELECT min(fetched_at)
           FROM states s
           WHERE s.departure_date = raised.departure_date AND s.train_number = raised.train_number
             AND NOT is_running AND fetched_at > raised_at) AS closed_at
FROM raised
