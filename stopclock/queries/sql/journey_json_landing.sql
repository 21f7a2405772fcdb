SELECT timezone('Europe/Helsinki', fetched_at)::DATE AS feed_date,
       count(*) AS documents,
       count(*) FILTER (timetable_rows IS NULL) AS null_lists,
       count(*) FILTER (len(timetable_rows) = 0) AS empty_lists,
       coalesce(sum(len(timetable_rows)), 0)::BIGINT AS stop_rows,
       coalesce(sum(len([1 FOR stop IN timetable_rows IF stop.actual_time <> ''])), 0)::BIGINT
           AS measured_rows,
       coalesce(sum(list_sum([len(stop.causes) FOR stop IN timetable_rows])), 0)::BIGINT
           AS cause_entries,
       max(journey_version) AS max_version
FROM journeys
GROUP BY ALL
