-- uses: run_weather
SELECT city, weather_date, precipitation_mm, max_wind_kmh, max_temp_c
FROM run_weather
WHERE run_date = (SELECT max(run_date) FROM weather_responses)
