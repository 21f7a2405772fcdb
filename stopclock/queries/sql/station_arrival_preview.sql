SELECT station_code,
       (row_number() OVER (PARTITION BY station_code ORDER BY departure_date, train_number))::INT
           AS preview_rank,
       concat_ws('_', train_number, departure_date, station_code, stop_type) AS stop_id,
       departure_date, difference_minutes,
       difference_minutes > 3 AS is_late,
       count(*) OVER (PARTITION BY station_code) AS station_arrivals
FROM $arrivals
QUALIFY preview_rank <= 10
