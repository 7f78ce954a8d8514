SELECT stop_id, stop_name, stop_lat, stop_lon, parent_station,
       min(pub_date) OVER (PARTITION BY stop_id) AS first_pub_date,
       pub_date AS last_pub_date,
       pub_date = max(pub_date) OVER () AS is_current
FROM stops
QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY pub_date DESC) = 1
