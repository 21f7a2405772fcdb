SELECT train_number, departure_date, station_code, difference_minutes AS delay_minutes
FROM $arrivals
WHERE difference_minutes BETWEEN -15 AND 90
