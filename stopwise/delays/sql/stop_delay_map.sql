-- uses: delays_with_daily_weather, region_stops
SELECT bpuic, s.stop_name, stop_lat, stop_lon, count(*) AS n_rows,
       sign(sum(arr_delay_sec)) * ((20 * abs(sum(arr_delay_sec)) + n_rows) // (2 * n_rows)) / 10
           AS avg_delay_sec
FROM delays_with_daily_weather
JOIN (SELECT DISTINCT * EXCLUDE (uuid) FROM region_stops) s ON stop_id = bpuic::VARCHAR
GROUP BY 1, 2, 3, 4
