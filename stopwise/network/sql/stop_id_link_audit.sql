WITH listed AS (
    SELECT 'call' AS kind, stop_id FROM stop_times UNION ALL SELECT 'stop', stop_id FROM stops
),
ids AS (
    SELECT kind, stop_id, split_part(regexp_replace(stop_id, '^Parent', ''), ':', 1) AS station
    FROM listed WHERE stop_id IS NOT NULL
    UNION ALL
    SELECT 'event', NULL, bpuic::VARCHAR FROM stop_events WHERE bpuic IS NOT NULL
)
SELECT station,
       count(*) FILTER (kind = 'event') AS event_rows,
       count(*) FILTER (kind = 'call') AS call_rows,
       count(*) FILTER (kind = 'stop') AS stop_rows,
       count(DISTINCT stop_id) AS id_forms,
       count(DISTINCT kind) = 3 AS linked
FROM ids
GROUP BY station
