-- uses: readings
WITH changes AS (
    SELECT *, [precipitation_mm, max_wind_kmh, max_temp_c] AS measures
    FROM readings
    WINDOW fetches AS (PARTITION BY city, weather_date ORDER BY fetched_at, response_id)
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER fetches
)
SELECT
    city, weather_date, row_number() OVER fetches AS version_no,
    precipitation_mm, max_wind_kmh, max_temp_c,
    fetched_at AS valid_from, lead(fetched_at) OVER fetches AS valid_to
FROM changes
WINDOW fetches AS (PARTITION BY city, weather_date ORDER BY fetched_at, response_id)
