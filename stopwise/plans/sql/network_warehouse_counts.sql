-- uses: week_region_stops, walking_pairs, week_stop_times, realtime_stop_ids
SELECT 'stops' AS metric, count(*) AS amount FROM week_region_stops
UNION ALL SELECT 'pairs', count(*) FROM walking_pairs
UNION ALL SELECT 'calls', count(*) FROM week_stop_times
UNION ALL SELECT 'realtime_ids', count(*) FROM realtime_stop_ids
UNION ALL SELECT 'stops_without_realtime', count(*)
          FROM week_region_stops ANTI JOIN realtime_stop_ids USING (stop_id)
UNION ALL SELECT 'trip_stops', count(DISTINCT (trip_id, stop_id)) FROM week_stop_times
UNION ALL SELECT 'monday_trip_stops', count(DISTINCT (trip_id, stop_id))
          FROM week_stop_times WHERE monday
UNION ALL SELECT 'unique_calls', count(*)
          FROM (SELECT DISTINCT * EXCLUDE (trip_id) FROM week_stop_times)
