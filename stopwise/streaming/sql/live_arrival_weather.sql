-- uses: local_observations, region_stops, weather_stations_by_region
WITH arrivals AS (
    SELECT DISTINCT operating_day, trip_id, bpuic, arr_time, arr_actual
    FROM stop_events
    WHERE bpuic IS NOT NULL AND arr_time IS NOT NULL AND arr_actual IS NOT NULL
), observed AS (
    SELECT DISTINCT stop_id, site, valid_time_gmt, local_time, precip_hrly, "temp", wspd
    FROM local_observations JOIN weather_stations_by_region USING (site) JOIN region_stops USING (uuid)
), met AS (
    SELECT bpuic, arr_time, count(*) AS n,
           avg(precip_hrly) AS avg_precip, avg("temp") AS avg_temp, avg(wspd) AS avg_wspd
    FROM (SELECT DISTINCT bpuic, arr_time, unnest([arr_time::DATE, arr_time::DATE - 1]) AS day FROM arrivals)
    JOIN observed ON stop_id = bpuic::VARCHAR AND local_time::DATE = day
    WHERE date_diff('second', local_time, arr_time) BETWEEN 0 AND 3599
    GROUP BY ALL
)
SELECT arrivals.*, date_diff('second', arr_time, arr_actual) AS delay_sec, coalesce(n, 0) AS observations,
       avg_precip, avg_temp, avg_wspd
FROM arrivals LEFT JOIN met USING (bpuic, arr_time)
