SELECT p.departure_date, p.train_number, fetched_at, report_id, max_delay_minutes, speed, lat, lon
FROM $poll_states p
LEFT JOIN $reports r
    ON r.train_number = p.train_number
   AND abs(epoch_us(observed_at) - epoch_us(fetched_at)) <= 120e6
WHERE is_running AND max_delay_minutes >= 10
