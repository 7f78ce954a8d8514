SELECT location_name, sensor_unit_id, time_bucket(INTERVAL 30 MINUTE, measured_at) AS slot,
       count(*) AS readings, avg(co2) AS co2
FROM co2_readings
WHERE NOT isnan(co2)
GROUP BY 1, 2, 3
