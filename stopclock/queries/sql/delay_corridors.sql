WITH RECURSIVE weak AS (
    SELECT least(from_station, to_station) AS one_end,
           greatest(from_station, to_station) AS other_end,
           count(*) AS legs,
           count(*) FILTER (arrival_delay > 3) AS late
    FROM $legs
    WHERE from_station <> to_station AND arrival_delay IS NOT NULL
    GROUP BY one_end, other_end
    QUALIFY legs >= 10 AND late * sum(legs) OVER () > legs * sum(late) OVER ()
), reach (station_code, member) AS (
    SELECT one_end, one_end FROM weak
    UNION
    SELECT if(station_code = one_end, other_end, one_end), member
    FROM reach JOIN weak ON station_code IN (one_end, other_end)
), members AS (
    SELECT station_code, min(member) AS corridor_id FROM reach GROUP BY ALL
), corridors AS (
    SELECT corridor_id,
           count(DISTINCT station_code) AS corridor_stations,
           count(one_end) AS corridor_sections,
           sum(late)::BIGINT AS late_legs
    FROM members LEFT JOIN weak ON station_code = one_end
    GROUP BY ALL
)
SELECT * FROM members JOIN corridors USING (corridor_id)
