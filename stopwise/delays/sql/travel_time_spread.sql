-- uses: trip_trajectories
WITH elapsed AS (
    SELECT trip_id, "sequence",
           (arr_actual_rel - first_value(arr_actual_rel) OVER run) / 60 AS elapsed_min
    FROM trip_trajectories
    WHERE arr_actual_rel IS NOT NULL
    WINDOW run AS (PARTITION BY operating_day, trip_id ORDER BY "sequence")
)
SELECT trip_id, "sequence", count(*) AS runs, min(elapsed_min) AS least_min,
       quantile_cont(elapsed_min, 0.25) AS q1_min, quantile_cont(elapsed_min, 0.5) AS median_min,
       quantile_cont(elapsed_min, 0.75) AS q3_min, max(elapsed_min) AS most_min
FROM elapsed
GROUP BY ALL
