SELECT lower(trim(product_id, ' ')) AS "mode",
       date_trunc('month', operating_day)::DATE AS month_start,
       count(*) AS num_stops
FROM stop_events
WHERE year(operating_day) = 2024 AND trim(product_id, ' ') <> ''
GROUP BY 1, 2
