-- uses: contained_points
WITH newest AS (
    SELECT regexp_replace(stop_id, '^Parent', '') AS id, stop_name, stop_lat, stop_lon
    FROM stops
    WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY pub_date DESC, stop_id LIKE 'Parent%') = 1
)
SELECT id AS stop_id, uuid, stop_name, stop_lat, stop_lon
FROM newest JOIN contained_points ON x = stop_lon AND y = stop_lat AND shape_level = 'district'
