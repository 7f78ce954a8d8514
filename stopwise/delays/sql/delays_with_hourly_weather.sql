-- uses: site_delays, hourly_weather
SELECT DISTINCT d.*, avg_wspd, avg_temp, avg_precip, rained
FROM site_delays d
JOIN hourly_weather w ON w.site = d.site AND w.day = operating_day AND w.hour = hour(arr_time)
