WITH marked AS (
    SELECT *, coalesce(
        speed = 0 AND lag(speed) OVER trace = 0
            AND epoch_us(observed_at) - epoch_us(lag(observed_at) OVER trace) <= 600e6,
        false) AS goes_on
    FROM $reports
    WHERE speed IS NOT NULL AND departure_date IS NOT NULL
    WINDOW trace AS (PARTITION BY train_number, departure_date ORDER BY observed_at, report_id)
), numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (
        PARTITION BY train_number, departure_date ORDER BY observed_at, report_id) AS episode
    FROM marked
)
SELECT max(report_id) FILTER (NOT goes_on) AS first_report_id, train_number, departure_date,
       min(observed_at) AS started_at,
       max(observed_at) AS ended_at,
       count(*) AS reports,
       max(lat) FILTER (NOT goes_on) AS lat,
       max(lon) FILTER (NOT goes_on) AS lon
FROM numbered
WHERE speed = 0
GROUP BY train_number, departure_date, episode
HAVING epoch_us(ended_at) - epoch_us(started_at) >= 300e6
