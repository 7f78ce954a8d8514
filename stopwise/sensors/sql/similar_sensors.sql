-- uses: sensor_series_merge
WITH profiles AS (
    SELECT sensor_unit_id, avg(altitude) AS x, avg(temperature) AS y, avg(humidity) AS z
    FROM sensor_series_merge
    WHERE slot >= '2017-09-01' AND slot < '2017-10-20 03:30:00'
    GROUP BY 1
    HAVING x + y + z IS NOT NULL
),
pairs AS (
    SELECT a.sensor_unit_id, b.sensor_unit_id AS neighbour_id,
           sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2) + pow(a.z - b.z, 2)) AS distance
    FROM profiles a JOIN profiles b ON a.sensor_unit_id <> b.sensor_unit_id
)
SELECT sensor_unit_id,
       row_number() OVER (PARTITION BY sensor_unit_id ORDER BY distance, neighbour_id)::INT
           AS neighbour_rank,
       neighbour_id, distance
FROM pairs
QUALIFY neighbour_rank <= 5
