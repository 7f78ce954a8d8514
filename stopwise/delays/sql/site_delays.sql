-- uses: event_delays, region_stops, weather_stations_by_region
SELECT operating_day, dow, trip_id, bpuic, e.stop_name, product_id,
       arr_time, arr_actual, dep_time, dep_actual, arr_delay_sec, dep_delay_sec, site
FROM event_delays e
JOIN region_stops ON stop_id = bpuic::VARCHAR
JOIN weather_stations_by_region USING (uuid)
WHERE year(operating_day) = 2024 AND dow <= 5 AND hour(arr_time) BETWEEN 6 AND 20
  AND e.stop_name IS NOT NULL AND product_id IS NOT NULL
  AND arr_delay_sec IS NOT NULL AND dep_delay_sec IS NOT NULL
