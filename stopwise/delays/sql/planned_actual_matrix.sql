-- uses: trip_trajectories, punctual_departure_days
WITH both_events AS (
    SELECT trip_id, bpuic, "sequence", operating_day, unnest(['arr', 'dep']) AS evt_type,
           unnest([arr_time_rel, dep_time_rel]) AS planned,
           unnest([arr_actual_rel, dep_actual_rel]) AS actual
    FROM trip_trajectories JOIN punctual_departure_days USING (trip_id, operating_day)
    WHERE bpuic IS NOT NULL
)
SELECT trip_id, bpuic, "sequence", evt_type,
       first(planned ORDER BY operating_day) FILTER (planned IS NOT NULL) AS planned_sec,
       list(operating_day ORDER BY operating_day) AS "days",
       list(actual ORDER BY operating_day) AS actual_sec
FROM both_events
GROUP BY trip_id, bpuic, "sequence", evt_type
