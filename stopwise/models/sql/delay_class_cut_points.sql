-- uses: delays_with_daily_weather
WITH cut AS (
    SELECT arr_delay_sec, quantile_disc(arr_delay_sec, [0.33, 0.66]) OVER () || [3600] AS ends
    FROM delays_with_daily_weather
    WHERE arr_delay_sec BETWEEN 0 AND 3600
),
classes AS (
    SELECT CASE WHEN arr_delay_sec <= ends[1] THEN 1 WHEN arr_delay_sec <= ends[2] THEN 2 ELSE 3 END
               AS number,
           ends, count(*) AS n_rows
    FROM cut
    GROUP BY 1, 2
)
SELECT ['small', 'medium', 'big'][number] AS delay_class, ends[number] AS upper_sec, n_rows,
       sum(n_rows) OVER () / (count(*) OVER () * n_rows) * [1.1, 1.2, 1.25][number] AS weight
FROM classes
