-- uses: event_history_features
WITH categories AS (
    SELECT feature, category, count(*) AS hits, sum(count(*)) OVER (PARTITION BY feature) AS total
    FROM (
        SELECT unnest(['bpuic', 'line_id', 'wx_phrase']) AS feature,
               unnest([bpuic::VARCHAR, line_id, wx_phrase]) AS category
        FROM event_history_features
    )
    GROUP BY 1, 2
),
numbers AS (
    SELECT unnest(['roll_avg_arr', 'roll_avg_dep', 'line_avg_arr', 'line_avg_dep',
                   'line_events', 'temp', 'rh', 'precip_hrly']) AS feature,
           unnest([roll_avg_arr, roll_avg_dep, line_avg_arr, line_avg_dep,
                   line_events, "temp", rh, precip_hrly]) AS amount
    FROM event_history_features
)
SELECT feature,
       (row_number() OVER (PARTITION BY feature ORDER BY hits DESC, category) - 1)::INT
           AS category_index,
       category, hits / total AS mean,
       if(total > 1, sqrt(hits * (1 - hits / total) / (total - 1)), 0) AS std
FROM categories
WHERE category IS NOT NULL
UNION ALL
SELECT feature, 0, NULL, avg(amount), coalesce(stddev_samp(amount), 0) FROM numbers GROUP BY feature
