-- uses: event_delays
SELECT bpuic, dow, hour(arr_time)::INT AS "hour", count(*) AS n_rows,
       sum(arr_delay_sec)::DOUBLE / count(*) AS mean_delay,
       if(count(DISTINCT arr_delay_sec) > 1, stddev_samp(arr_delay_sec), 0) AS std_dev_delay
FROM event_delays
WHERE year(operating_day) = 2024 AND bpuic IS NOT NULL AND arr_delay_sec BETWEEN 0 AND 3600
GROUP BY 1, 2, 3
