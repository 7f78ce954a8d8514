-- uses: week_stop_times
WITH calls AS (
    SELECT DISTINCT trip_id, stop_id, stop_sequence, arrival_sec AS arrives, departure_sec
    FROM week_stop_times
    WHERE monday AND arrival_sec IS NOT NULL AND departure_sec IS NOT NULL
)
SELECT stop_id, row_number() OVER at_stop AS "position",
       lag(trip_id) OVER at_stop AS from_trip, trip_id AS to_trip,
       lag(arrives) OVER at_stop AS arrival_sec, departure_sec,
       greatest(departure_sec - arrival_sec, 0) AS wait_sec
FROM calls
WINDOW at_stop AS (PARTITION BY stop_id ORDER BY departure_sec, arrives, trip_id, stop_sequence)
QUALIFY from_trip <> to_trip
