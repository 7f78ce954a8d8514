-- The shapes that strictly contain each position of a stop or weather station.
-- uses: shape_edges
WITH points AS (
    SELECT stop_lon AS x, stop_lat AS y FROM stops UNION SELECT lon, lat FROM weather_stations
),
per_ring AS (
    SELECT x, y, uuid, polygon, ring,
           count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1
               AS inside,
           bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
                   AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_border
    FROM points JOIN shape_edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY x, y, uuid, polygon, ring
)
SELECT DISTINCT x, y, uuid, shape_name, shape_level
FROM per_ring JOIN geo_shapes USING (uuid)
GROUP BY x, y, uuid, shape_name, shape_level, polygon
HAVING bool_or(ring = 1 AND inside) AND NOT bool_or(on_border OR (ring > 1 AND inside))
