-- uses: trip_trajectories
SELECT trip_id, operating_day, dep_actual_rel - dep_time_rel AS dep_delay_sec
FROM trip_trajectories
WHERE "sequence" = 1 AND dep_delay_sec BETWEEN -300 AND 300
