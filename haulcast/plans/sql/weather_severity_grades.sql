-- uses: graded_weather
SELECT * REPLACE (
    coalesce(precipitation_mm, 0) AS precipitation_mm,
    coalesce(max_wind_kmh, 0) AS max_wind_kmh,
    coalesce(max_temp_c, 0) AS max_temp_c
)
FROM graded_weather
