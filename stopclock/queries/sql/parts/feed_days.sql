-- Every recorded feed with each of the thirty days before the as-of date.
SELECT feed_id, DATE '2025-03-01' + unnest(range(30))::INT AS feed_date
FROM (SELECT DISTINCT feed_id FROM feed_responses)
