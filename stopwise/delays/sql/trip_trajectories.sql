-- uses: frequent_trips
WITH circuits AS (SELECT circuit_id FROM stop_events SEMI JOIN frequent_trips USING (trip_id))
SELECT operating_day, trip_id, (row_number() OVER run)::INT AS "sequence", bpuic,
       first_value(dep_time IGNORE NULLS) OVER run AS start_time,
       date_diff('second', start_time, arr_time) AS arr_time_rel,
       date_diff('second', start_time, arr_actual) AS arr_actual_rel,
       date_diff('second', start_time, dep_time) AS dep_time_rel,
       date_diff('second', start_time, dep_actual) AS dep_actual_rel
FROM stop_events SEMI JOIN circuits USING (circuit_id)
WHERE year(operating_day) = 2024 AND NOT unplanned AND NOT failed
WINDOW run AS (
    PARTITION BY operating_day, trip_id
    ORDER BY arr_time NULLS FIRST, arr_actual NULLS FIRST, dep_time NULLS FIRST,
             dep_actual NULLS FIRST, bpuic NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
