-- uses: timed_calls, week_region_stops
SELECT DISTINCT trip_id, stop_id, stop_sequence, arrival_sec, departure_sec,
       monday, tuesday, wednesday, thursday, friday, saturday, sunday
FROM timed_calls c
JOIN trips t USING (trip_id)
JOIN service_calendar s USING (service_id)
JOIN week_region_stops USING (stop_id)
WHERE c.pub_date BETWEEN '2024-07-01' AND '2024-07-07'
  AND t.pub_date BETWEEN '2024-07-01' AND '2024-07-07'
  AND s.pub_date BETWEEN '2024-07-01' AND '2024-07-07'
