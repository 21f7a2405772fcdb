WITH files AS (
    SELECT feed_id,
           CASE WHEN json_valid(file_text) THEN json_extract(file_text, '$[*]') END AS entries
    FROM staged_files
    WHERE file_name = 'stations.json'
)
SELECT feed_id, entry_seq::INT AS entry_seq,
       entry ->> 'stationShortCode' AS station_code,
       entry ->> 'stationName' AS station_name,
       (entry ->> 'stationUICCode')::BIGINT AS station_uic_code,
       entry ->> 'type' AS station_type,
       entry ->> 'countryCode' AS country_code,
       (entry ->> 'passengerTraffic')::BOOLEAN AS passenger_traffic,
       (entry ->> 'latitude')::DOUBLE AS latitude,
       (entry ->> 'longitude')::DOUBLE AS longitude
FROM (SELECT feed_id, generate_subscripts(entries, 1) - 1 AS entry_seq, unnest(entries) AS entry
      FROM files)
