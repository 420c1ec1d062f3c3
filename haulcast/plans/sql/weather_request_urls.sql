-- A double as text is its shortest spelling. The rare one with an exponent is exact to 20 places.
WITH spelled AS (
    SELECT
        *,
        list_transform([lat + 0, lon + 0], lambda degrees: if(
            degrees::VARCHAR LIKE '%e%', rtrim(printf('%.20f', degrees), '0'), degrees::VARCHAR
        )) AS texts
    FROM cities
)
SELECT
    city_id, city,
    CASE WHEN isfinite(lat) AND isfinite(lon) THEN
        '/v1/forecast?latitude=' || texts[1] || '&longitude=' || texts[2]
        || '&past_days=30&forecast_days=1'
        || '&daily=precipitation_sum,wind_speed_10m_max,temperature_2m_max'
        || '&timezone=Africa%2FCasablanca'
    END AS request_path
FROM spelled
