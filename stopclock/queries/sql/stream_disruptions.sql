SELECT departure_date, train_number, max_delay_minutes, worst_station_code, cause,
       if(count(*) FILTER (max_delay_minutes >= 30) OVER (PARTITION BY departure_date) >= 3,
          'alert', 'warning') AS status
FROM $disrupted
