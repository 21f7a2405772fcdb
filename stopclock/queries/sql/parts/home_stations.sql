-- The stations of the home country.
SELECT station_code, station_name, latitude, longitude FROM stations WHERE country_code = 'FI'
