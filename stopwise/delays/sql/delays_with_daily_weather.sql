-- uses: site_delays, daily_precipitation
SELECT DISTINCT d.*, total_daily_precip, rained
FROM site_delays d JOIN daily_precipitation w ON w.site = d.site AND w.day = operating_day
