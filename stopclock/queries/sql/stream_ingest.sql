WITH payloads AS $journey_files
SELECT feed_id, file_date,
       count(DISTINCT journey_seq) AS documents,
       count(*) AS bronze_rows,
       count(actual_time) AS measured_rows,
       max(actual_time) AS last_actual_time,
       coalesce(sum(difference_minutes) FILTER (actual_time IS NOT NULL), 0)::BIGINT AS delay_sum
FROM $document_rows
GROUP BY ALL
