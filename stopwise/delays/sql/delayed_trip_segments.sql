-- uses: stop_risk_observed
WITH segments AS (
    SELECT *, lead(bpuic) OVER (PARTITION BY operating_day, trip_id ORDER BY dep_time, bpuic)
                  AS next_bpuic
    FROM (SELECT DISTINCT operating_day, trip_id, dep_time, bpuic FROM stop_events)
    WHERE dep_time IS NOT NULL AND bpuic IS NOT NULL
)
SELECT s.*, coalesce(mean_delay, 0) AS expected_delay_sec,
       dep_time + to_seconds(floor(expected_delay_sec)) AS effective_time
FROM segments s
LEFT JOIN stop_risk_observed r
       ON r.bpuic = s.bpuic AND r.dow = isodow(operating_day) AND r.hour = hour(dep_time)
WHERE next_bpuic IS NOT NULL
