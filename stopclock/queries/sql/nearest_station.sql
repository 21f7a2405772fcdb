-- Every report is measured against every station.
WITH sites AS (
    SELECT *
    FROM stations
    WHERE latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
), nearest AS (
    SELECT report_id, train_number,
           min(struct_pack(km := 2 * 6371 * asin(sqrt(
               pow(sin(radians(latitude - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(latitude))
                   * pow(sin(radians(longitude - lon) / 2), 2))), station_code)) AS site
    FROM $reports LEFT JOIN sites ON true
    WHERE is_located
    GROUP BY ALL
)
SELECT report_id, train_number, site.station_code, site.km AS distance_km FROM nearest
