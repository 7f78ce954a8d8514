-- uses: trip_trajectories
SELECT trip_id, bpuic, list_sort(list(DISTINCT "sequence")) AS "sequences",
       count(DISTINCT "sequence") = 1 AS consistent
FROM trip_trajectories
WHERE bpuic IS NOT NULL
GROUP BY trip_id, bpuic
