-- uses: timetable_edges, stop_risk_observed
SELECT e.*, coalesce(same.mean_delay, earlier.mean_delay, 0) AS risk_sec,
       coalesce(same.std_dev_delay, earlier.std_dev_delay, 0) AS std_sec
FROM timetable_edges e
LEFT JOIN stop_risk_observed same
       ON same.bpuic::VARCHAR = split_part(from_stop, ':', 1) AND same.dow = e.dow
      AND same.hour = arrival_sec // 3600
LEFT JOIN stop_risk_observed earlier
       ON earlier.bpuic::VARCHAR = split_part(from_stop, ':', 1) AND earlier.dow = e.dow
      AND earlier.hour = arrival_sec // 3600 - 1
