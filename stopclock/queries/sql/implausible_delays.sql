SELECT train_number, departure_date, station_code, stop_type, difference_minutes,
       if(difference_minutes < 0, 'too_early', 'too_late') AS violation,
       (epoch_us(actual_time) - epoch_us(scheduled_time)) / 6e7 AS clock_minutes
FROM $stops
WHERE difference_minutes < -60 OR difference_minutes > 600
