-- uses: live_arrival_weather
SELECT * FROM live_arrival_weather WHERE observations > 0
