-- uses: weather_records
SELECT * EXCLUDE (weather_severity_score) FROM weather_records
