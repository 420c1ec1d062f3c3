-- uses: readings
WITH forecast AS (
    SELECT DISTINCT ON (city, weather_date) * FROM readings
    WHERE run_date = weather_date
    ORDER BY fetched_at, response_id
), final AS (
    SELECT DISTINCT ON (city, weather_date) * FROM readings
    WHERE run_date > weather_date
    ORDER BY fetched_at DESC, response_id DESC
)
SELECT
    forecast.weather_severity_score AS forecast_severity,
    final.weather_severity_score AS final_severity,
    count(*) AS city_days,
    avg(abs(forecast.precipitation_mm - final.precipitation_mm)) AS rain_error_mm,
    avg(abs(forecast.max_wind_kmh - final.max_wind_kmh)) AS wind_error_kmh
FROM forecast
JOIN final USING (city, weather_date)
GROUP BY ALL
