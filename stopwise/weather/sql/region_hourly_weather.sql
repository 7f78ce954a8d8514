-- uses: weather_observations, weather_stations_by_region
WITH sites AS (
    SELECT DISTINCT uuid, site
    FROM weather_stations_by_region JOIN geo_shapes USING (uuid)
    WHERE shape_level = 'district'
),
reports AS (
    SELECT uuid, date_trunc('hour', local_time) AS hour_start, "temp", rh, precip_hrly, wx_phrase,
           count(wx_phrase) OVER (PARTITION BY uuid, hour_start, wx_phrase) AS votes
    FROM weather_observations JOIN sites USING (site)
)
SELECT uuid, hour_start, avg("temp") AS "temp", avg(rh) AS rh, avg(precip_hrly) AS precip_hrly,
       first(wx_phrase ORDER BY votes DESC, wx_phrase) AS wx_phrase
FROM reports
GROUP BY uuid, hour_start
