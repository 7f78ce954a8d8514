-- uses: weather_observations
SELECT date_trunc('hour', local_time) AS hour_start, site, valid_time_gmt, "temp",
       rank() OVER (PARTITION BY hour_start ORDER BY "temp" DESC)::INT AS temp_rank
FROM weather_observations
WHERE "temp" IS NOT NULL
QUALIFY temp_rank <= 5
