-- uses: event_delays
WITH calls AS (
    SELECT DISTINCT operating_day, trip_id, arr_time, arr_actual, dep_time, dep_actual, bpuic,
           arr_delay_sec, dep_delay_sec
    FROM event_delays
)
SELECT operating_day, trip_id, (row_number() OVER run)::INT AS "sequence", bpuic,
       arr_delay_sec AS actual_sec, lag(dep_delay_sec) OVER run AS forecast_sec,
       (actual_sec > 300)::INT AS late, least(greatest(forecast_sec / 600, 0), 1) AS score
FROM calls
WINDOW run AS (
    PARTITION BY operating_day, trip_id
    ORDER BY arr_time NULLS FIRST, arr_actual NULLS FIRST, dep_time NULLS FIRST,
             dep_actual NULLS FIRST, bpuic NULLS FIRST)
QUALIFY actual_sec BETWEEN -600 AND 7200 AND forecast_sec BETWEEN -600 AND 7200
