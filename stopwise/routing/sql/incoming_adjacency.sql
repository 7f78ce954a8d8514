-- uses: routing_edges
SELECT to_stop, count(*)::INT AS in_degree,
       list(struct_pack(from_stop, edge_type, arrival_sec, travel_sec, trip_id, risk_sec)
            ORDER BY from_stop, edge_type, arrival_sec, travel_sec, trip_id, risk_sec) AS incoming
FROM routing_edges
GROUP BY to_stop
