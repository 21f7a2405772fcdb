WITH wanted AS $feed_days
SELECT feed_id, feed_date, outcome,
       CASE WHEN outcome = 'not_reached' THEN 0 ELSE attempt END AS requests,
       CASE outcome WHEN 'not_reached' THEN 0 WHEN 'rate_limited' THEN 30
            ELSE [0, 5, 15][attempt] END AS backoff_seconds,
       CASE WHEN outcome = 'landed' THEN coalesce(strlen(body), 0) END AS landed_bytes
FROM $fetch_outcomes
