-- uses: last_readings
SELECT
    city, weather_date, precipitation_mm, max_wind_kmh, max_temp_c, response_id,
    weather_severity_score
FROM last_readings
