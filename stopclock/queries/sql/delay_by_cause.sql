WITH cells AS (
    SELECT coalesce(nullif(detailed_category_name, ''), category_name, '') AS cause_name,
           origin, destination,
           hour(timezone('Europe/Helsinki', actual_time))::INT AS local_hour,
           count(*) AS delayed_stops,
           count(DISTINCT (train_number, departure_date)) AS journey_count,
           sum(delay)::BIGINT AS delay_minutes
    FROM $journey_rows
    LEFT JOIN cause_details d ON d.detailed_category_code = causes[1].detailed_category_code
    LEFT JOIN cause_categories c ON c.category_code = causes[1].category_code
    WHERE delay > 0 AND len(causes) > 0
    GROUP BY ALL
), ranks AS (
    SELECT cause_name,
           (row_number() OVER (ORDER BY sum(delay_minutes) DESC, cause_name))::INT AS cause_rank
    FROM cells
    GROUP BY cause_name
)
SELECT * FROM cells JOIN ranks USING (cause_name)
