-- uses: rides_with_risk, walking_edges
SELECT 'transit' AS edge_type, from_stop, to_stop, route_id, trip_id, instance, arrival_sec,
       travel_sec, risk_sec, std_sec
FROM rides_with_risk
WHERE dow = 4 AND arrival_sec BETWEEN 14 * 3600 AND 15 * 3600
UNION ALL
SELECT 'walk', from_stop, to_stop, NULL, NULL, NULL, NULL, travel_sec, 0, 0 FROM walking_edges
