-- uses: local_observations
SELECT site, valid_time_gmt, local_time,
       month(local_time)::INT AS "month", day(local_time)::INT AS dayofmonth,
       hour(local_time)::INT AS "hour", minute(local_time)::INT AS "minute",
       isodow(local_time)::INT AS dow,
       * EXCLUDE (site, valid_time_gmt, local_time)
FROM local_observations
WHERE year(local_time) = 2024
