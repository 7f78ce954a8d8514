SELECT DISTINCT bpuic::VARCHAR AS stop_id
FROM stop_events
WHERE operating_day BETWEEN '2024-07-01' AND '2024-07-31' AND bpuic IS NOT NULL
