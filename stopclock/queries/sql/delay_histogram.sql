WITH delays AS (
    SELECT difference_minutes AS delay FROM $arrivals WHERE difference_minutes BETWEEN -10 AND 60
), bins AS (
    SELECT lo, hi, unnest(range(1, if(lo = hi, 2, 51)))::INT AS bin
    FROM (SELECT min(delay) AS lo, max(delay) AS hi FROM delays HAVING count(*) > 0)
)
SELECT bin,
       lo + (hi - lo) * (bin - 1) / 50 AS lower_edge,
       lo + (hi - lo) * bin / 50 AS upper_edge,
       count(delay) AS arrivals
FROM bins
LEFT JOIN delays ON (delay - lo) * 50 >= (hi - lo) * (bin - 1)
                AND ((delay - lo) * 50 < (hi - lo) * bin OR bin = 50 OR lo = hi)
GROUP BY ALL
