WITH messages AS (
    SELECT channel_id, message_seq, max(connection_no) AS last_connection,
           count(DISTINCT connection_no) AS connections, bool_or(is_report) AS is_report
    FROM $deliveries
    GROUP BY ALL
)
SELECT channel_id,
       max(last_connection) - 1 AS drops,
       count(*) AS messages,
       count(*) FILTER (connections > 1) AS redelivered,
       max(message_seq) - min(message_seq) + 1 - count(*) AS missed,
       count(*) FILTER (NOT is_report) AS without_report
FROM messages
GROUP BY ALL
