-- uses: stop_realtime_index, contained_points
SELECT uuid, shape_name,
       count(*) AS total_stops,
       count(*) FILTER (realtime_status = 'has_data') AS with_realtime,
       total_stops - with_realtime AS without_realtime,
       ((20000 * without_realtime + total_stops) // (2 * total_stops)) / 100 AS percent_without,
       min(stop_lat) AS min_lat, max(stop_lat) AS max_lat,
       min(stop_lon) AS min_lon, max(stop_lon) AS max_lon,
       (min_lat + max_lat) / 2 AS center_lat, (min_lon + max_lon) / 2 AS center_lon
FROM stop_realtime_index
JOIN contained_points ON x = stop_lon AND y = stop_lat AND shape_level = 'district'
GROUP BY uuid, shape_name
