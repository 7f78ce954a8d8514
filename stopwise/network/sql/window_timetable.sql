-- uses: week_stop_times
SELECT min(trip_id) AS trip_id, * EXCLUDE (trip_id)
FROM week_stop_times
WHERE monday AND departure_sec > 18 * 3600 + 180 AND arrival_sec < 20 * 3600
GROUP BY ALL
