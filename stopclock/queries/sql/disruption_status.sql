SELECT departure_date,
       count(*) FILTER (is_running) AS running_trains,
       count(*) FILTER (is_running AND max_delay_minutes >= 30) AS severe_count,
       count(*) FILTER (is_running AND max_delay_minutes BETWEEN 10 AND 29) AS mild_count,
       CASE WHEN severe_count + mild_count = 0 THEN 'ok'
            WHEN severe_count >= 3 THEN 'alert'
            ELSE 'warning' END AS status
FROM $latest_polls LEFT JOIN $poll_states USING (departure_date, train_number, fetched_at)
GROUP BY departure_date
