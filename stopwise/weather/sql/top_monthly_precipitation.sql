-- uses: weather_observations
WITH per_hour AS (
    SELECT site, "month", dayofmonth, "hour", max(precip_hrly) AS precip
    FROM weather_observations WHERE precip_hrly IS NOT NULL GROUP BY ALL
),
per_month AS (SELECT site, "month", round(sum(precip), 6) AS total_precip FROM per_hour GROUP BY ALL),
positions AS (
    SELECT DISTINCT ON (site) * FROM weather_stations WHERE lat + lon IS NOT NULL ORDER BY lat, lon
)
SELECT row_number() OVER (ORDER BY total_precip DESC, site, "month")::INT AS place,
       site, "month", total_precip, lat, lon
FROM per_month LEFT JOIN positions USING (site)
QUALIFY place <= 10
