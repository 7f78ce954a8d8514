-- uses: contained_points
WITH newest AS (
    SELECT * FROM stops
    WHERE pub_date BETWEEN '2024-07-01' AND '2024-07-07'
    QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY pub_date DESC) = 1
)
SELECT stop_id, stop_name, stop_lat, stop_lon
FROM newest SEMI JOIN contained_points ON x = stop_lon AND y = stop_lat AND shape_level = 'district'
WHERE NOT regexp_full_match(stop_id, 'Parent[[:xdigit:]]+|[[:xdigit:]]+(:[[:xdigit:]]+)+')
