-- uses: week_region_stops, walking_pairs, realtime_stop_ids
SELECT *,
       if(stop_id IN (SELECT stop_id FROM realtime_stop_ids), 'has_data', 'no_data')
           AS realtime_status,
       stop_id IN (SELECT unnest([stop_id_a, stop_id_b]) FROM walking_pairs) AS connected
FROM week_region_stops
