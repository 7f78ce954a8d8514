-- uses: weather_observations
SELECT site, valid_time_gmt, date_trunc('hour', local_time) AS hour_start, "temp",
       (sum("temp") OVER recent)::DOUBLE / count("temp") OVER recent AS avg_temp
FROM weather_observations
WINDOW recent AS (
    PARTITION BY site ORDER BY valid_time_gmt RANGE BETWEEN 10740 PRECEDING AND CURRENT ROW)
