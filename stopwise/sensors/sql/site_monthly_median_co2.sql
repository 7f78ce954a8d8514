-- uses: sensor_series_merge
SELECT location_name, date_trunc('month', slot)::DATE AS month_start, altitude,
       count(*) AS slots, median(co2) AS median_co2
FROM sensor_series_merge
WHERE altitude IS NOT NULL AND co2 IS NOT NULL
GROUP BY 1, 2, 3
