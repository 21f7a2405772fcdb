SELECT * FROM $gold_stations
