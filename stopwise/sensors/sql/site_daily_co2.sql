-- uses: sensor_series_merge
SELECT location_name, slot::DATE AS "day", lat, lon, altitude, count(*) AS slots, avg(co2) AS mean_co2
FROM sensor_series_merge
WHERE lat + lon + altitude + co2 IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
