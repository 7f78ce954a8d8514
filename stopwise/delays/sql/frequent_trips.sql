-- uses: week_region_stops
SELECT operator_abrv, trip_id, count(DISTINCT operating_day)::INT AS active_days
FROM stop_events
WHERE year(operating_day) = 2024 AND operator_abrv IS NOT NULL
  AND lower(trim(stop_name, ' ')) IN (SELECT lower(trim(stop_name, ' ')) FROM week_region_stops)
GROUP BY operator_abrv, trip_id
HAVING active_days >= 200
