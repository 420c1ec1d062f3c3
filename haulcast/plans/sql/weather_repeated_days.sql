-- uses: graded_weather
WITH repeated AS (
    SELECT
        city, weather_date,
        count(*) AS weather_rows,
        count(DISTINCT [precipitation_mm, max_wind_kmh, max_temp_c]) AS distinct_readings,
        min(weather_severity_score) AS min_severity,
        max(weather_severity_score) AS max_severity,
        (SELECT count(*) FROM shipments WHERE origin = city AND event_date = weather_date)
            AS shipment_rows
    FROM graded_weather
    WHERE weather_date IS NOT NULL
    GROUP BY city, weather_date
    HAVING count(*) > 1
)
SELECT *, shipment_rows * (weather_rows - 1) AS surplus_facts FROM repeated
