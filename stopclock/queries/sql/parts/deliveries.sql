-- Each delivery of the push feed with the fields of its position, and whether it is a report.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS item FROM push_messages
)
SELECT channel_id, connection_no, message_seq,
       try_cast(item ->> 'trainNumber' AS BIGINT) AS train_number,
       item ->> 'departureDate' AS departure_date,
       CASE WHEN (item ->> 'timestamp') SIMILAR TO '[0-9-]{10}T[0-9:]{8}(\.\d+)?(Z|[+-][0-9:]+)'
           THEN try_cast(item ->> 'timestamp' AS TIMESTAMPTZ) END AS observed_at,
       try_cast(item ->> 'speed' AS INT) AS speed,
       try_cast(item ->> '$.location.coordinates[1]' AS DOUBLE) AS lat,
       try_cast(item ->> '$.location.coordinates[0]' AS DOUBLE) AS lon,
       train_number IS NOT NULL AND observed_at IS NOT NULL
           AND json_type(item, 'trainNumber') LIKE '%INT'
           AND coalesce(json_type(item, 'departureDate') IN ('VARCHAR', 'NULL'), true)
           AND ((item ->> 'speed') IS NULL
                OR speed IS NOT NULL AND json_type(item, 'speed') LIKE '%INT')
           AND coalesce(json_type(item, 'location') IN ('OBJECT', 'NULL'), true)
           AND coalesce(json_type(item, '$.location.coordinates') IN ('ARRAY', 'NULL'), true)
           AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'],
                            json_type(item, '$.location.coordinates[*]')) AS is_report
FROM parsed
