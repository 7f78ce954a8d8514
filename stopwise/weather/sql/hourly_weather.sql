-- uses: weather_observations
SELECT site, local_time::DATE AS "day", "hour", dow,
       avg(precip_hrly) AS avg_precip, avg("temp") AS avg_temp, avg(wspd) AS avg_wspd,
       round(avg_precip, 6) > 0.1 AS rained
FROM weather_observations
WHERE dow <= 5 AND "hour" BETWEEN 6 AND 20
GROUP BY 1, 2, 3, 4
HAVING avg_precip + avg_temp + avg_wspd IS NOT NULL
