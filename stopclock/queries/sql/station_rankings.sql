WITH eligible AS (
    SELECT station_code, station_name, stop_count, punctuality_pct, avg_delay_minutes
    FROM $gold_stations
    WHERE stop_count >= 50
), ranked AS (
    SELECT 'best' AS ranking,
           (row_number() OVER (ORDER BY punctuality_pct DESC, station_code))::INT AS place, *
    FROM eligible
    UNION ALL
    SELECT 'worst', (row_number() OVER (ORDER BY punctuality_pct, station_code))::INT, *
    FROM eligible
)
SELECT * FROM ranked WHERE place <= 10
