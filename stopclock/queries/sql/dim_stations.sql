SELECT station_code, station_name, latitude, longitude, passenger_traffic, country_code
FROM stations
WHERE country_code = 'FI'
