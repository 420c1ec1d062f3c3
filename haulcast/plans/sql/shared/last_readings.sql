-- The last reading of each city and day.
-- uses: readings
SELECT *
FROM readings
QUALIFY 1 = row_number() OVER (
    PARTITION BY city, weather_date ORDER BY fetched_at DESC, response_id DESC
)
