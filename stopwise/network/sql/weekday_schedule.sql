-- uses: timed_calls, region_stops
WITH calls AS (
    SELECT route_id, trip_id, stop_sequence, stop_id, stop_name, arrival_sec, departure_sec,
           unnest([1, 2, 3, 4, 5]) AS dow,
           unnest([monday, tuesday, wednesday, thursday, friday]) AS runs
    FROM timed_calls c
    JOIN trips t USING (trip_id)
    JOIN service_calendar s USING (service_id)
    JOIN region_stops USING (stop_id)
    WHERE year(c.pub_date) = 2024 AND year(t.pub_date) = 2024 AND year(s.pub_date) = 2024
      AND arrival_sec // 3600 BETWEEN 6 AND 20
)
SELECT DISTINCT route_id, trip_id, dow, stop_sequence, stop_id, stop_name, arrival_sec, departure_sec
FROM calls
WHERE runs
