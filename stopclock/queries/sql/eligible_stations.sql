SELECT * FROM $gold_stations WHERE stop_count >= 50
