-- uses: event_delays
SELECT line_id, strftime(operating_day, '%Y-%m') AS year_month,
       avg(arr_delay_sec) AS line_avg_arr, avg(dep_delay_sec) AS line_avg_dep, count(*) AS line_events
FROM event_delays
WHERE line_id IS NOT NULL
GROUP BY ALL
