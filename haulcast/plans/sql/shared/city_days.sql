-- The worst severity of each city and day.
-- uses: graded_weather
SELECT city, weather_date, max(weather_severity_score) AS severity
FROM graded_weather
WHERE weather_date IS NOT NULL
GROUP BY ALL
