-- The arrivals that have happened.
SELECT * FROM $stops WHERE stop_type = 'ARRIVAL' AND actual_time IS NOT NULL
