-- uses: readings
SELECT * EXCLUDE (weather_severity_score) FROM readings
