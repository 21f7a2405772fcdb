SELECT cause.category_code, cause.detailed_category_code,
       coalesce(nullif(detailed_category_name, ''), category_name, '') AS cause_name,
       CASE WHEN detailed_category_name <> '' THEN 'detail'
            WHEN category_name <> '' THEN 'category'
            ELSE 'none' END AS resolved_by,
       count(*) AS mentions,
       count(*) FILTER (place = 1) AS first_mentions
FROM (SELECT unnest(causes) AS cause, generate_subscripts(causes, 1) AS place FROM $stops)
LEFT JOIN cause_details d ON d.detailed_category_code = cause.detailed_category_code
LEFT JOIN cause_categories c ON c.category_code = cause.category_code
GROUP BY ALL
