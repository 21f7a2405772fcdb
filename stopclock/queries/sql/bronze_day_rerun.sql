WITH chosen AS (
    SELECT *, if(departure_date = '2025-03-30', 2, 1) AS written_by,
           [stop.difference_minutes FOR stop IN timetable_rows IF stop.actual_time <> ''] AS delays
    FROM journeys
    WHERE try_cast(departure_date AS DATE)::VARCHAR = departure_date
    QUALIFY row_number() OVER (
        PARTITION BY train_number, departure_date
        ORDER BY epoch_us(fetched_at) * if(written_by = 1, 1, -1)) = 1
)
SELECT departure_date::DATE AS departure_date, written_by,
       count(*) AS journey_count,
       sum(greatest(len(timetable_rows), 1))::BIGINT AS bronze_rows,
       coalesce(sum(len(delays)), 0)::BIGINT AS measured_rows,
       coalesce(sum(list_sum(delays)), 0)::BIGINT AS delay_sum
FROM chosen
GROUP BY ALL
