-- uses: event_delays
WITH daily AS (
    SELECT bpuic, operating_day,
           avg(arr_delay_sec) AS daily_avg_arr, avg(dep_delay_sec) AS daily_avg_dep
    FROM event_delays WHERE bpuic IS NOT NULL GROUP BY ALL
)
SELECT *, avg(daily_avg_arr) OVER recent AS roll_avg_arr, avg(daily_avg_dep) OVER recent AS roll_avg_dep
FROM daily
WINDOW recent AS (PARTITION BY bpuic ORDER BY operating_day ROWS 29 PRECEDING)
