-- uses: routing_edges
SELECT from_stop, to_stop, floor(min(travel_sec + risk_sec) + 0.5)::INT AS weight_sec,
       min(travel_sec) AS nominal_sec
FROM routing_edges
GROUP BY 1, 2
