-- uses: delays_with_daily_weather
WITH per_stop AS (
    SELECT bpuic, count(seen) AS train_rows, avg(seen) AS mean, stddev_samp(seen) AS spread
    FROM (
        SELECT bpuic, CASE WHEN operating_day < '2024-10-20' THEN arr_delay_sec END AS seen
        FROM delays_with_daily_weather WHERE arr_delay_sec BETWEEN 0 AND 3600
    )
    GROUP BY bpuic
)
SELECT bpuic, train_rows, coalesce(mean, avg(mean) OVER ()) AS stop_avg_delay,
       coalesce(spread, avg(spread) OVER ()) AS stop_std_delay
FROM per_stop
