-- uses: region_stops
WITH pairs AS (
    SELECT DISTINCT a.stop_id AS from_stop, b.stop_id AS to_stop,
           2 * 6371000 * asin(sqrt(
               pow(sin(radians(b.stop_lat - a.stop_lat) / 2), 2)
               + cos(radians(a.stop_lat)) * cos(radians(b.stop_lat))
                 * pow(sin(radians(b.stop_lon - a.stop_lon) / 2), 2)
           )) AS metres
    FROM region_stops a
    JOIN region_stops b ON b.stop_lat BETWEEN a.stop_lat - 0.005 AND a.stop_lat + 0.005
)
SELECT from_stop, to_stop, greatest(metres, 40) AS distance_m,
       floor(distance_m / 1.4 + 0.5)::INT AS travel_sec
FROM pairs
WHERE from_stop <> to_stop AND metres <= 500
