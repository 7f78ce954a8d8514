-- uses: contained_points
SELECT DISTINCT site, lat, lon, uuid
FROM weather_stations JOIN contained_points ON x = lon AND y = lat
