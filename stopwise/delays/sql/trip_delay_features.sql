-- uses: trip_trajectories, home_regions, region_hourly_weather
WITH calls AS (
    SELECT *, greatest(coalesce(arr_actual_rel - arr_time_rel, 0),
                       coalesce(dep_actual_rel - dep_time_rel, 0)) AS delay_sec,
           (delay_sec > 300)::INT AS late
    FROM trip_trajectories
    WHERE bpuic IS NOT NULL AND delay_sec <= 28800
)
SELECT operating_day, trip_id, "sequence", bpuic, delay_sec, late,
       (count(*) OVER past)::INT AS hist_obs, coalesce(avg(late) OVER past, 0) AS hist_rate,
       hour(start_time)::INT AS "hour",
       coalesce(w.temp, 15) AS "temp", coalesce(w.rh, 50) AS rh,
       coalesce(w.precip_hrly, 0) AS precip_hrly, coalesce(w.wx_phrase, 'Unknown') AS wx_phrase
FROM calls
LEFT JOIN home_regions h ON stop_id = bpuic::VARCHAR
LEFT JOIN region_hourly_weather w ON w.uuid = h.uuid AND hour_start = date_trunc('hour', start_time)
WINDOW past AS (
    PARTITION BY trip_id, bpuic ORDER BY operating_day, "sequence"
    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
