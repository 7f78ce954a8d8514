-- uses: sliding_temperature
SELECT hour_start, site, valid_time_gmt, avg_temp,
       rank() OVER (PARTITION BY hour_start ORDER BY avg_temp DESC)::INT AS avg_rank
FROM sliding_temperature
WHERE avg_temp IS NOT NULL
QUALIFY avg_rank <= 5
