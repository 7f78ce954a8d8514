-- uses: timed_calls
WITH days AS (
    SELECT day::DATE AS service_date, (SELECT max(pub_date) FROM trips WHERE pub_date <= day) AS pub_date
    FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS year(day)
)
SELECT service_date, route_id, pub_date, count(DISTINCT trip_id) AS n_trips,
       count(DISTINCT (trip_id, stop_sequence)) FILTER (stop_sequence IS NOT NULL) AS n_calls,
       min(departure_sec) AS first_departure_sec, max(arrival_sec) AS last_arrival_sec
FROM days
JOIN service_calendar USING (pub_date)
JOIN trips USING (pub_date, service_id)
LEFT JOIN timed_calls USING (pub_date, trip_id)
WHERE service_date BETWEEN start_date AND end_date
  AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)]
GROUP BY ALL
