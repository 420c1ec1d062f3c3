-- uses: last_readings
SELECT city, weather_date, precipitation_mm, max_wind_kmh, max_temp_c, response_id
FROM last_readings
UNION ALL
(
    SELECT DISTINCT ON (city, weather_date) *, NULL
    FROM weather_daily
    ANTI JOIN last_readings USING (city, weather_date)
    WHERE weather_date IS NOT NULL
    ORDER BY
        precipitation_mm DESC NULLS LAST, max_wind_kmh DESC NULLS LAST, max_temp_c DESC NULLS LAST
)
