-- uses: trip_trajectories
SELECT trip_id, num_stops, count(*) AS freq
FROM (SELECT operating_day, trip_id, count(*)::INT AS num_stops FROM trip_trajectories GROUP BY ALL)
GROUP BY ALL
