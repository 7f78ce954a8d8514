-- uses: week_region_stops
SELECT a.stop_id AS stop_id_a, b.stop_id AS stop_id_b,
       a.stop_name AS stop_name_a, b.stop_name AS stop_name_b,
       2 * 6371000 * asin(sqrt(
           pow(sin(radians(b.stop_lat - a.stop_lat) / 2), 2)
           + cos(radians(a.stop_lat)) * cos(radians(b.stop_lat))
             * pow(sin(radians(b.stop_lon - a.stop_lon) / 2), 2)
       )) AS distance_m
FROM week_region_stops a
JOIN week_region_stops b ON b.stop_lat BETWEEN a.stop_lat - 0.005 AND a.stop_lat + 0.005
WHERE a.stop_id <> b.stop_id AND distance_m < 500
