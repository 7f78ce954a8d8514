-- uses: delays_with_daily_weather
SELECT bpuic, dow, hour(arr_time)::INT AS "hour", rained, count(*) AS n_rows,
       sum(arr_delay_sec)::DOUBLE / count(*) AS mean_delay,
       if(count(DISTINCT arr_delay_sec) > 1, stddev_samp(arr_delay_sec), 0) AS std_dev_delay
FROM delays_with_daily_weather
WHERE arr_delay_sec BETWEEN 0 AND 3600
GROUP BY 1, 2, 3, 4
