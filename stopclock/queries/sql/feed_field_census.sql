WITH listed AS (
    SELECT file_date, unnest(documents) AS item FROM $journey_files
), objects AS (
    SELECT *, count(*) OVER (PARTITION BY file_date, level) AS total
    FROM (SELECT file_date, 'journey' AS level, item FROM listed
          UNION ALL
          SELECT file_date, 'stop', unnest(json_extract(item, '$.timeTableRows[*]')) FROM listed)
    WHERE json_type(item) = 'OBJECT'
)
SELECT file_date, level, field_name,
       count(*) AS present,
       count(*) FILTER (json_type(item, '$."' || field_name || '"') = 'NULL') AS null_values,
       max(total) - count(*) AS absent,
       min(file_date) OVER (PARTITION BY level, field_name) AS first_seen
FROM (SELECT *, unnest(list_distinct(json_keys(item))) AS field_name FROM objects)
GROUP BY file_date, level, field_name
