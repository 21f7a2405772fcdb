-- The staged files that are named for a real day and hold a JSON array.
SELECT feed_id,
       try_cast(regexp_extract(file_name, '^trains_(\d{4}-\d\d-\d\d)\.json\z', 1) AS DATE)
           AS file_date,
       CASE WHEN json_valid(file_text) THEN json_extract(file_text, '$[*]') END AS documents
FROM staged_files
WHERE file_date IS NOT NULL
