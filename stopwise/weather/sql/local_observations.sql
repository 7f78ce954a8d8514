-- Every observation that has a time, of any year.
SELECT site, timezone('Europe/Zurich', to_timestamp(o.valid_time_gmt)) AS local_time, o.*
FROM (SELECT site, unnest(observations) AS o FROM weather_history)
WHERE o.valid_time_gmt IS NOT NULL
