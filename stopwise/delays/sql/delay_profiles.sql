-- uses: delays_with_daily_weather
WITH bucketed AS (
    SELECT arr_delay_sec,
           unnest(['dow', 'hour', 'time_of_day', 'rain', 'precip', 'mode']) AS dimension,
           unnest([
               dow::VARCHAR,
               CASE WHEN hour(dep_time) BETWEEN 7 AND 20 THEN hour(dep_time)::VARCHAR END,
               CASE WHEN dep_time::TIME < '07:00:00' THEN NULL
                    WHEN dep_time::TIME < '09:30:00' THEN 'morning'
                    WHEN dep_time::TIME < '16:00:00' THEN 'day'
                    WHEN dep_time::TIME < '19:00:00' THEN 'evening' END,
               if(rained, 'Rain', 'No Rain'),
               coalesce(list_min(list_filter(
                   [0, 5, 10, 15, 20, 25, 30, 40], lambda mm: mm >= total_daily_precip)), 50)::VARCHAR,
               product_id
           ]) AS bucket
    FROM delays_with_daily_weather
)
SELECT dimension, bucket, count(*) AS n_rows,
       sign(sum(arr_delay_sec)) * ((20 * abs(sum(arr_delay_sec)) + n_rows) // (2 * n_rows)) / 10
           AS avg_delay_sec
FROM bucketed
WHERE bucket IS NOT NULL
GROUP BY dimension, bucket
