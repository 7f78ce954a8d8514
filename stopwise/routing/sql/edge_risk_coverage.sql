-- uses: timetable_edges, stop_risk_observed
SELECT e.dow, arrival_sec // 3600 AS "hour", count(*) AS edges, count(bpuic) AS with_risk,
       count(*) - count(bpuic) AS without_risk,
       count(DISTINCT to_stop) FILTER (bpuic IS NULL) AS stops_without_risk
FROM timetable_edges e
LEFT JOIN stop_risk_observed r
       ON bpuic::VARCHAR = to_stop AND r.dow = e.dow AND r.hour = arrival_sec // 3600
GROUP BY 1, 2
