-- The journeys that are disrupted at their latest poll, with the cause in words.
SELECT p.*, max_delay_minutes, worst_station_code,
       coalesce(nullif(detailed_category_name, ''), category_name, '') AS cause
FROM $latest_polls p
JOIN $poll_states s USING (departure_date, train_number, fetched_at)
LEFT JOIN cause_details d ON d.detailed_category_code = s.blamed.detailed_category_code
LEFT JOIN cause_categories c ON c.category_code = s.blamed.category_code
WHERE is_running AND max_delay_minutes >= 10
