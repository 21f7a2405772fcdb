WITH marked AS (
    SELECT *, epoch_us(observed_at) - epoch_us(lag(observed_at) OVER (
        PARTITION BY train_number ORDER BY observed_at)) > 600e6 AS follows_gap
    FROM $reports
    WHERE lat IS NOT NULL AND lon IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (
        PARTITION BY train_number ORDER BY observed_at) AS session_no
    FROM marked
)
SELECT train_number, min(observed_at) AS started_at, max(observed_at) AS ended_at,
       count(*) AS reports, max(speed) AS max_speed
FROM numbered
GROUP BY train_number, session_no
