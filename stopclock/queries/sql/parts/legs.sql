-- Each departure with the arrival that directly follows it.
WITH route AS $journey_rows
SELECT d.station_code AS from_station, a.station_code AS to_station,
       d.delay AS departure_delay, a.delay AS arrival_delay,
       (epoch_us(a.actual_time) - epoch_us(d.actual_time)) / 1e6 AS run_seconds
FROM route d JOIN route a USING (train_number, departure_date)
WHERE a.place = d.place + 1 AND d.stop_type = 'DEPARTURE' AND a.stop_type = 'ARRIVAL'
