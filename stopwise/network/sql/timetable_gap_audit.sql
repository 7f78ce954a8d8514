-- uses: timetable_edges
WITH rides AS (
    SELECT *,
           EXISTS (
               FROM timetable_edges onward
               WHERE onward.trip_id = ride.trip_id AND onward.instance = ride.instance
                 AND onward.dow = ride.dow AND onward.from_stop = ride.to_stop
                 AND onward.arrival_sec >= ride.arrival_sec
           ) AS goes_on,
           arrival_sec - lag(arrival_sec) OVER (
               PARTITION BY route_id, dow, from_stop, to_stop ORDER BY arrival_sec) AS gap_sec
    FROM timetable_edges ride
), links AS (
    SELECT route_id, dow, from_stop, to_stop, list(arrival_sec // 3600) AS hours,
           max(gap_sec) AS longest_gap_sec, count(*) FILTER (NOT goes_on) AS ending_rides,
           list_sort(list_distinct(list(if(goes_on, NULL, trip_id)))) AS ending_trip_ids
    FROM rides
    GROUP BY ALL
), counted AS (
    SELECT *, list_transform(generate_series(list_min(hours), list_max(hours)),
                             lambda one: len(list_filter(hours, lambda other: other = one))) AS per_hour
    FROM links
)
SELECT route_id, dow, from_stop, to_stop, len(hours) AS rides,
       list_min(per_hour) AS least_per_hour, list_max(per_hour) AS most_per_hour,
       len(list_filter(per_hour, lambda n: n = 0))::INT AS empty_hours, longest_gap_sec, ending_rides,
       if(ending_rides < len(hours), ending_trip_ids, []) AS vanishing_trip_ids
FROM counted
