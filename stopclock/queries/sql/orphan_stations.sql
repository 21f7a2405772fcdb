SELECT station_code,
       CASE WHEN station_code IN (SELECT station_code FROM stations) THEN 'foreign'
            WHEN upper(trim(station_code, ' ')) IN (SELECT station_code FROM stations)
                THEN 'misspelt'
            ELSE 'unlisted' END AS reason,
       count(*) AS stops,
       count(DISTINCT (train_number, departure_date)) AS journey_count,
       min(departure_date) AS first_date,
       max(departure_date) AS last_date
FROM $stops ANTI JOIN $home_stations USING (station_code)
GROUP BY station_code
