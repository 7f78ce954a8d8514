-- uses: delays_with_daily_weather
WITH plausible AS (
    SELECT bpuic, operating_day, arr_delay_sec
    FROM delays_with_daily_weather WHERE arr_delay_sec BETWEEN -600 AND 7200
)
SELECT d.bpuic, d.operating_day, count(arr_delay_sec) AS past_count,
       coalesce(avg((arr_delay_sec > 300)::INT), 0) AS past_late_rate,
       coalesce(avg(arr_delay_sec), 0) AS past_mean,
       coalesce(stddev_samp(arr_delay_sec), 0) AS past_std
FROM (SELECT DISTINCT bpuic, operating_day FROM plausible) d
LEFT JOIN plausible p
       ON p.bpuic = d.bpuic AND p.operating_day BETWEEN d.operating_day - 7 AND d.operating_day - 1
GROUP BY 1, 2
