-- The bronze rows of a relation named payloads: feed_id, file_date and a list of JSON documents.
WITH listed AS (
    SELECT feed_id, file_date, generate_subscripts(documents, 1) - 1 AS journey_seq,
           unnest(documents) AS journey
    FROM payloads
), sound AS (
    SELECT *, journey ->> 'departureDate' AS date_text,
           json_extract(journey, '$.timeTableRows[*]') AS stop_list
    FROM listed
    QUALIFY bool_and(date_text IS NULL
                     OR coalesce(try_cast(date_text AS DATE)::VARCHAR = date_text, false))
        OVER (PARTITION BY feed_id, file_date)
), flat AS (
    SELECT *, generate_subscripts(stop_list, 1) - 1 AS stop_seq, unnest(stop_list) AS stop
    FROM sound
    UNION ALL
    SELECT *, NULL, NULL FROM sound WHERE len(stop_list) = 0
)
SELECT feed_id, file_date, journey_seq::INT AS journey_seq, stop_seq::INT AS stop_seq,
       (journey ->> 'trainNumber')::BIGINT AS train_number,
       try_cast(date_text AS DATE) AS departure_date,
       journey ->> 'operatorShortCode' AS operator_code,
       journey ->> 'trainType' AS train_type,
       journey ->> 'trainCategory' AS train_category,
       journey ->> 'commuterLineID' AS commuter_line_id,
       (journey ->> 'cancelled')::BOOLEAN AS train_cancelled,
       journey ->> 'timetableType' AS timetable_type,
       stop ->> 'stationShortCode' AS station_code,
       (stop ->> 'stationUICCode')::BIGINT AS station_uic_code,
       stop ->> 'countryCode' AS country_code,
       stop ->> 'type' AS stop_type,
       (stop ->> 'trainStopping')::BOOLEAN AS train_stopping,
       (stop ->> 'commercialStop')::BOOLEAN AS commercial_stop,
       stop ->> 'commercialTrack' AS commercial_track,
       (stop ->> 'cancelled')::BOOLEAN AS cancelled,
       CASE WHEN (stop ->> 'scheduledTime') SIMILAR TO '[0-9-]{10}T[0-9:]{8}(\.\d+)?(Z|[+-][0-9:]+)'
           THEN try_cast((stop ->> 'scheduledTime') AS TIMESTAMPTZ) END AS scheduled_time,
       CASE WHEN (stop ->> 'actualTime') SIMILAR TO '[0-9-]{10}T[0-9:]{8}(\.\d+)?(Z|[+-][0-9:]+)'
           THEN try_cast((stop ->> 'actualTime') AS TIMESTAMPTZ) END AS actual_time,
       (stop ->> 'differenceInMinutes')::INT AS difference_minutes
FROM flat
