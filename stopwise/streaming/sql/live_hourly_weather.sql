-- uses: local_observations
SELECT site, date_trunc('hour', local_time) AS hour_start, count(*) AS observations,
       avg(precip_hrly) AS avg_precip, avg("temp") AS avg_temp, avg(wspd) AS avg_wspd,
       coalesce(round(avg_precip, 6) > 0.1, false) AS rained
FROM local_observations
GROUP BY 1, 2
