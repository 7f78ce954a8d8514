-- uses: planned_actual_matrix
SELECT trip_id, unnest("days") AS operating_day, "sequence", evt_type, bpuic, planned_sec,
       (abs(unnest(actual_sec) - planned_sec) > 300)::INT AS flag
FROM planned_actual_matrix
WHERE planned_sec IS NOT NULL
