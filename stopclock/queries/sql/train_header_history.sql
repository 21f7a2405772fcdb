WITH polls AS (
    SELECT DISTINCT train_number, departure_date, fetched_at,
           struct_pack(operator_code, train_type, train_category, commuter_line_id, timetable_type,
                       train_cancelled) AS header
    FROM journeys
    WHERE departure_date IS NOT NULL
), changes AS (
    SELECT *, row_number() OVER journey AS poll_no,
           count(*) OVER (PARTITION BY train_number, departure_date) AS poll_count
    FROM polls
    WINDOW journey AS (PARTITION BY train_number, departure_date ORDER BY fetched_at)
    QUALIFY header IS DISTINCT FROM lag(header) OVER journey
)
SELECT train_number, departure_date, (row_number() OVER journey)::INT AS period_no, header.*,
       fetched_at AS valid_from,
       lead(fetched_at) OVER journey AS valid_to,
       coalesce(lead(poll_no) OVER journey, poll_count + 1) - poll_no AS polls
FROM changes
WINDOW journey AS (PARTITION BY train_number, departure_date ORDER BY fetched_at)
