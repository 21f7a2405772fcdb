SELECT report_id, train_number, observed_at, speed, lat, lon, speed_band,
       coalesce(speed > 0, false) AS is_moving
FROM $reports
WHERE lat IS NOT NULL AND lon IS NOT NULL
