WITH valid AS $valid_rows,
fact AS (
    SELECT DISTINCT train_number || '_' || departure_date AS train_key, station_code, stop_type,
           train_key || '_' || station_code || '_' || stop_type AS stop_id
    FROM valid
), trains AS (
    SELECT DISTINCT train_number || '_' || departure_date AS train_key, header FROM valid
), keys (layers, table_name, column_name, key_values) AS (
    VALUES
        (['raw', 'silver'], 'fact_train_stops', 'stop_id', array(SELECT stop_id FROM fact)),
        (['raw', 'silver'], 'dim_trains', 'train_key', array(SELECT train_key FROM trains)),
        (['raw', 'silver'], 'dim_date', 'date_day',
         array(SELECT DISTINCT departure_date::VARCHAR FROM valid)),
        (['raw', 'silver'], 'dim_stations', 'station_code',
         array(SELECT station_code FROM $home_stations)),
        (['gold'], 'gold_station_punctuality', 'station_code',
         array(SELECT station_code FROM $gold_stations)),
        (['gold'], 'gold_daily_punctuality', 'departure_date',
         array(SELECT departure_date::VARCHAR FROM $gold_daily))
), results (layers, table_name, column_name, check_name, failures) AS (
    SELECT layers, table_name, column_name, 'not_null', len(key_values) - list_count(key_values)
    FROM keys
    UNION ALL
    SELECT layers, table_name, column_name, 'unique',
           coalesce(len([n FOR n IN map_values(list_histogram(key_values)) IF n > 1]), 0)
    FROM keys
    UNION ALL
    SELECT ['raw', 'silver'], 'fact_train_stops', 'stop_type', 'not_null',
           count(*) FILTER (stop_type IS NULL)
    FROM fact
    UNION ALL
    SELECT ['raw', 'silver'], 'fact_train_stops', 'stop_type', 'accepted_values',
           count(*) FILTER (stop_type NOT IN ('ARRIVAL', 'DEPARTURE'))
    FROM fact
    UNION ALL
    SELECT ['silver'], 'fact_train_stops', 'train_key', 'not_null',
           count(*) FILTER (train_key IS NULL)
    FROM fact
    UNION ALL
    SELECT ['silver'], 'fact_train_stops', 'station_code', 'not_null',
           count(*) FILTER (station_code IS NULL)
    FROM fact
    UNION ALL
    SELECT ['silver'], 'fact_train_stops', 'train_key', 'relationships', count(*)
    FROM fact ANTI JOIN trains USING (train_key)
)
SELECT unnest(layers) AS layer, table_name, column_name, check_name, failures,
       failures = 0 AS passed
FROM results
