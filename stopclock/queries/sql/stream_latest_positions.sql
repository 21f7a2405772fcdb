SELECT train_number, report_id, observed_at, speed, speed_band, lat, lon FROM $latest_reports
