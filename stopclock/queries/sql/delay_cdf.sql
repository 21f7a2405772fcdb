SELECT difference_minutes AS delay_minutes,
       count(*) AS arrivals,
       100 * sum(count(*)) OVER (ORDER BY difference_minutes) / sum(count(*)) OVER ()
           AS cumulative_pct
FROM $arrivals
WHERE difference_minutes BETWEEN -15 AND 90
GROUP BY difference_minutes
