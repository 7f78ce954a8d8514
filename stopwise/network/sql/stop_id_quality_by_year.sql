WITH ids AS (
    SELECT 'stop_times' AS source_table, pub_date, stop_id FROM stop_times
    UNION ALL SELECT 'stops', pub_date, stop_id FROM stops
)
SELECT source_table, year(pub_date)::INT AS "year", count(*) AS total_rows,
       count(*) - count(stop_id) AS null_ids,
       count(*) FILTER (
           length(trim(stop_id, ' ')) <= 2 OR stop_id LIKE 'Parent%'
           OR NOT regexp_matches(stop_id, '[[:alnum:]]') OR len(string_split(stop_id, ':')) > 2
       ) AS invalid_ids
FROM ids
GROUP BY 1, 2
UNION ALL
SELECT 'stop_events', year(operating_day)::INT, count(*), count(*) - count(bpuic), 0
FROM stop_events
GROUP BY 2
