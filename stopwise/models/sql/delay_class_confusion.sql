-- uses: previous_stop_forecast
WITH classed AS (
    SELECT CASE WHEN actual_sec <= 300 THEN 'small' WHEN actual_sec <= 600 THEN 'medium'
                ELSE 'big' END AS true_class,
           CASE WHEN forecast_sec <= 300 THEN 'small' WHEN forecast_sec <= 600 THEN 'medium'
                ELSE 'big' END AS predicted_class,
           actual_sec
    FROM previous_stop_forecast
    WHERE actual_sec >= 0 AND actual_sec < 900
),
cells AS (
    SELECT *, unnest(['small', 'medium', 'big']) AS predicted_class
    FROM (SELECT unnest(['small', 'medium', 'big']) AS true_class)
)
SELECT true_class, predicted_class, count(actual_sec) AS n_rows,
       n_rows / nullif(sum(count(actual_sec)) OVER (PARTITION BY true_class), 0) AS "share"
FROM cells LEFT JOIN classed USING (true_class, predicted_class)
GROUP BY 1, 2
