WITH recorded AS (
    SELECT DISTINCT trip_id, bpuic::VARCHAR AS station,
           date_diff('second', operating_day::TIMESTAMP, coalesce(dep_time, arr_time)) AS planned_sec
    FROM stop_events
    WHERE bpuic IS NOT NULL AND coalesce(dep_time, arr_time) IS NOT NULL
), clocks AS (
    SELECT pub_date, trip_id, split_part(stop_id, ':', 1) AS station,
           string_split(list_filter([departure_time, arrival_time],
                                    lambda t: regexp_full_match(t, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]'))[1],
                        ':')::INT[] AS clock
    FROM stop_times
    WHERE stop_id IS NOT NULL
), published AS (
    SELECT DISTINCT pub_date, trip_id, station, clock[1] * 3600 + clock[2] * 60 + clock[3] AS planned_sec
    FROM clocks
    WHERE clock IS NOT NULL
), candidates AS (
    SELECT r.trip_id, p.trip_id AS linked, count(*) / (r.calls + p.calls - count(*)) AS similarity
    FROM (SELECT *, count(*) OVER (PARTITION BY trip_id) AS calls FROM recorded) r
    JOIN (SELECT *, count(*) OVER (PARTITION BY pub_date, trip_id) AS calls FROM published) p
         USING (station, planned_sec)
    GROUP BY r.trip_id, r.calls, p.pub_date, p.trip_id, p.calls
    HAVING count(*) >= 2
), best AS (
    SELECT trip_id, similarity, list_sort(list(DISTINCT linked)) AS linked
    FROM (FROM candidates QUALIFY similarity = max(similarity) OVER (PARTITION BY trip_id))
    GROUP BY ALL
)
SELECT trip_id, coalesce(calls, 0)::INT AS calls, similarity, coalesce(linked, []) AS timetable_trip_ids
FROM (SELECT DISTINCT trip_id FROM stop_events)
LEFT JOIN (SELECT trip_id, count(*) AS calls FROM recorded GROUP BY ALL) USING (trip_id)
LEFT JOIN best USING (trip_id)
