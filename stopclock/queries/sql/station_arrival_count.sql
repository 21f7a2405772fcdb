SELECT station_code, count(*) AS station_arrivals FROM $arrivals GROUP BY ALL
