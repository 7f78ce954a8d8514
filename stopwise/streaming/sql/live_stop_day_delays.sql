-- uses: event_delays
SELECT bpuic, operating_day, count(*) AS arrivals,
       count(*) FILTER (arr_delay_sec > 300) AS late_arrivals, avg(arr_delay_sec) AS avg_delay_sec
FROM (SELECT DISTINCT operating_day, trip_id, bpuic, arr_time, arr_delay_sec FROM event_delays)
WHERE bpuic IS NOT NULL AND arr_delay_sec IS NOT NULL
GROUP BY 1, 2
