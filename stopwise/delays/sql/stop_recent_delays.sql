-- uses: delays_with_daily_weather
WITH featured AS (
    SELECT *,
           coalesce(avg((arr_delay_sec > 300)::INT)
                    OVER (at_stop ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS past_late_rate,
           (count(*) OVER (at_stop ROWS BETWEEN 6 PRECEDING AND 2 PRECEDING))::INT AS past_count,
           coalesce(avg(arr_delay_sec)
                    OVER (at_stop ROWS BETWEEN 6 PRECEDING AND 2 PRECEDING), 0) AS past_mean,
           coalesce(stddev_samp(arr_delay_sec)
                    OVER (at_stop ROWS BETWEEN 6 PRECEDING AND 2 PRECEDING), 0) AS past_std,
           lag(arr_delay_sec, 1, 0) OVER at_stop AS prev_delay_sec
    FROM (SELECT DISTINCT bpuic, operating_day, arr_time, trip_id, arr_delay_sec
          FROM delays_with_daily_weather)
    WINDOW at_stop AS (PARTITION BY bpuic ORDER BY operating_day, arr_time, trip_id, arr_delay_sec)
)
SELECT bpuic,
       row_number() OVER (PARTITION BY bpuic ORDER BY operating_day, arr_time, trip_id, arr_delay_sec)
           AS "position",
       featured.* EXCLUDE (bpuic)
FROM delays_with_daily_weather
JOIN featured USING (bpuic, operating_day, arr_time, trip_id, arr_delay_sec)
