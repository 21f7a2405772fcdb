SELECT * EXCLUDE (day_name, is_weekend, cancelled_stops) FROM $gold_daily
