-- uses: climate_values
SELECT sensor_unit_id, measured_at,
       avg(reading) FILTER (measure = 'temperature') AS temperature,
       avg(reading) FILTER (measure = 'humidity') AS humidity
FROM climate_values
GROUP BY 1, 2
