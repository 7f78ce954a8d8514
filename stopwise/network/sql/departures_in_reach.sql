-- uses: week_stop_times, walking_pairs, request_validation
WITH leaving AS (
    SELECT here.*, first(later.stop_id ORDER BY later.stop_sequence, later.stop_id) AS next_stop
    FROM week_stop_times here
    JOIN week_stop_times later ON later.trip_id = here.trip_id AND later.stop_sequence > here.stop_sequence
    GROUP BY ALL
), valid AS (
    FROM request_validation JOIN journey_requests USING (request_id) WHERE status = 'ok'
), reach AS (
    SELECT valid.*, origin_stop_id AS stop_id, 0 AS walk_sec FROM valid
    UNION ALL
    SELECT valid.*, stop_id_b, ceil(distance_m * 60 / 50)::INT
    FROM valid JOIN walking_pairs ON stop_id_a = origin_stop_id
)
SELECT request_id, stop_id, departure_sec, next_stop, min(trip_id) AS trip_id, walk_sec
FROM reach JOIN leaving USING (stop_id)
WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][dow]
  AND departure_sec BETWEEN depart_sec + walk_sec AND arrive_sec
GROUP BY ALL
