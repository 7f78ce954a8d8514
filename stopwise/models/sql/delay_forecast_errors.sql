-- uses: previous_stop_forecast
SELECT count(*) AS n_rows,
       sqrt(avg(pow(forecast_sec - actual_sec, 2))) AS rmse,
       avg(abs(forecast_sec - actual_sec)) AS mae,
       1 - rmse * rmse / nullif(var_pop(actual_sec), 0) AS r2
FROM previous_stop_forecast
