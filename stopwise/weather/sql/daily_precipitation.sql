-- uses: weather_observations
WITH per_hour AS (
    SELECT site, local_time::DATE AS "day", dow, "hour", max(precip_hrly) AS precip
    FROM weather_observations
    WHERE dow <= 5 AND "hour" BETWEEN 6 AND 20 AND precip_hrly IS NOT NULL
    GROUP BY ALL
)
SELECT site, "day", dow, round(sum(precip), 6) AS total_daily_precip,
       total_daily_precip > 0.1 AS rained
FROM per_hour
GROUP BY site, "day", dow
