-- uses: weather_stations_by_region, daily_precipitation, hourly_weather, region_stops
-- uses: delays_with_hourly_weather, weekday_schedule, timetable_edges
SELECT 'weather_stations_by_region' AS stage, count(*) AS row_count FROM weather_stations_by_region
UNION ALL SELECT 'daily_precipitation', count(*) FROM daily_precipitation
UNION ALL SELECT 'hourly_weather', count(*) FROM hourly_weather
UNION ALL SELECT 'region_stops', count(*) FROM region_stops
UNION ALL SELECT 'delays_with_hourly_weather', count(*) FROM delays_with_hourly_weather
UNION ALL SELECT 'weekday_schedule', count(*) FROM weekday_schedule
UNION ALL SELECT 'timetable_edges', count(*) FROM timetable_edges
