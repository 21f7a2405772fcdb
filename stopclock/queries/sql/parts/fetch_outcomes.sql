-- How the requests of a relation named wanted, with feed_id and feed_date, end.
WITH final_attempts AS (
    SELECT w.feed_id, w.feed_date, w.attempt::INT AS attempt, http_status, body
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM wanted) w
    LEFT JOIN feed_responses USING (feed_id, feed_date, attempt)
    WHERE http_status IS DISTINCT FROM 429 OR w.attempt = 3
    QUALIFY row_number() OVER (PARTITION BY w.feed_id, w.feed_date ORDER BY w.attempt) = 1
)
SELECT feed_id, feed_date, attempt, body,
       CASE WHEN feed_date > min(feed_date) FILTER (http_status IS NULL) OVER (PARTITION BY feed_id)
                THEN 'not_reached'
            WHEN http_status IS NULL THEN 'connection_error'
            WHEN http_status = 200 THEN 'landed'
            WHEN http_status = 429 THEN 'rate_limited'
            ELSE 'http_error' END AS outcome
FROM final_attempts
