-- The region whose weather counts for a stop.
-- uses: region_stops
SELECT stop_id, min(uuid) AS uuid FROM region_stops GROUP BY stop_id
