SELECT DISTINCT channel_id, message_seq, train_number, departure_date, observed_at, speed, lat, lon
FROM $deliveries
WHERE is_report
