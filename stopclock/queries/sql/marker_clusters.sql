WITH RECURSIVE placed AS (
    SELECT *, floor(zoom * lon) AS x, floor(2 * zoom * lat) AS y
    FROM (SELECT *, unnest([4, 16, 64]) AS zoom FROM $latest_reports WHERE is_located)
), reach (zoom, x, y, member) AS (
    SELECT zoom, x, y, min(train_number) FROM placed GROUP BY ALL
    UNION
    SELECT p.zoom, p.x, p.y, member
    FROM reach r JOIN placed p ON p.zoom = r.zoom AND abs(p.x - r.x) <= 1 AND abs(p.y - r.y) <= 1
)
SELECT zoom, train_number, cluster_id,
       count(*) OVER members AS cluster_size,
       avg(lat) OVER members AS center_lat,
       avg(lon) OVER members AS center_lon
FROM placed
JOIN (SELECT zoom, x, y, min(member) AS cluster_id FROM reach GROUP BY ALL) USING (zoom, x, y)
WINDOW members AS (PARTITION BY zoom, cluster_id)
