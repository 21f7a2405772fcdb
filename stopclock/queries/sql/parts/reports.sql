-- Each position report once, with its coordinates and speed band.
SELECT DISTINCT report_id, train_number, departure_date, observed_at, speed,
       geo_location.coordinates[2] AS lat,
       geo_location.coordinates[1] AS lon,
       lat <> 0 AND lon <> 0 AND abs(lat) <= 90 AND abs(lon) <= 180 AS is_located,
       CASE WHEN speed >= 140 THEN 'fast' WHEN speed >= 60 THEN 'medium' ELSE 'slow' END
           AS speed_band
FROM train_positions
