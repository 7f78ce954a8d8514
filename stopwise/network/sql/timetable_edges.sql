-- uses: weekday_schedule
WITH originals AS (
    SELECT min(trip_id) AS trip_id, * EXCLUDE (trip_id) FROM weekday_schedule GROUP BY ALL
),
instances AS (
    SELECT *, row_number() OVER (
        PARTITION BY trip_id, dow, stop_sequence
        ORDER BY arrival_sec, departure_sec NULLS FIRST, stop_id, route_id)::INT AS instance
    FROM originals
),
links AS (
    SELECT *, lag(stop_id) OVER trip AS from_stop, arrival_sec - lag(arrival_sec) OVER trip AS elapsed
    FROM instances
    WINDOW trip AS (PARTITION BY trip_id, dow, instance ORDER BY stop_sequence)
)
SELECT route_id, dow, from_stop, stop_id AS to_stop, arrival_sec,
       if(elapsed = 0, 40, elapsed) AS travel_sec, trip_id, instance
FROM links
WHERE from_stop <> stop_id AND elapsed >= 0
QUALIFY row_number() OVER (
    PARTITION BY route_id, dow, from_stop, to_stop, arrival_sec, travel_sec
    ORDER BY trip_id, instance) = 1
