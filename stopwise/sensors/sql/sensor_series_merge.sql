-- uses: climate_readings_long
WITH readings AS (
    SELECT sensor_unit_id, measured_at, unnest(['temperature', 'humidity']) AS measure,
           unnest([temperature, humidity]) AS reading
    FROM climate_readings_long
    UNION ALL SELECT sensor_unit_id, measured_at, 'co2', co2 FROM co2_readings
),
known AS (
    SELECT sensor_unit_id, measure, time_bucket(INTERVAL 30 MINUTE, measured_at) AS slot,
           avg(reading) AS reading
    FROM readings WHERE NOT isnan(reading) GROUP BY 1, 2, 3
),
grid AS (
    SELECT *, unnest(['co2', 'temperature', 'humidity']) AS measure
    FROM (
        SELECT sensor_unit_id,
               unnest(generate_series(min(slot), max(slot), INTERVAL 30 MINUTE)) AS slot
        FROM known WHERE measure <> 'co2' GROUP BY 1
    )
),
in_span AS (SELECT * FROM known SEMI JOIN grid USING (sensor_unit_id, measure, slot)),
filled AS (
    SELECT g.*, CASE WHEN b.slot IS NULL OR a.slot = b.slot THEN a.reading
                     ELSE a.reading + (b.reading - a.reading)
                                      * epoch(g.slot - a.slot) / epoch(b.slot - a.slot) END AS reading
    FROM grid g
    ASOF LEFT JOIN in_span a
         ON a.sensor_unit_id = g.sensor_unit_id AND a.measure = g.measure AND g.slot >= a.slot
    ASOF LEFT JOIN in_span b
         ON b.sensor_unit_id = g.sensor_unit_id AND b.measure = g.measure AND g.slot <= b.slot
),
wide AS (
    SELECT sensor_unit_id, slot, max(reading) FILTER (measure = 'co2') AS co2,
           max(reading) FILTER (measure = 'temperature') AS temperature,
           max(reading) FILTER (measure = 'humidity') AS humidity
    FROM filled GROUP BY 1, 2
),
latest AS (
    SELECT sensor_unit_id, first(location_name ORDER BY measured_at DESC, location_name) AS location_name
    FROM co2_readings GROUP BY 1
)
SELECT sensor_unit_id, slot, location_name, co2, temperature, humidity, city_zone, altitude, lon, lat
FROM wide LEFT JOIN latest USING (sensor_unit_id) LEFT JOIN sensor_sites USING (location_name)
