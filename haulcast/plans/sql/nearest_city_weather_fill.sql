-- uses: city_days
WITH needs AS (
    SELECT origin, event_date FROM shipments
    WHERE event_date IS NOT NULL AND origin IN (SELECT city FROM cities)
    EXCEPT
    SELECT city, weather_date FROM weather_daily
), located AS (
    SELECT * FROM cities WHERE abs(lat) <= 90 AND abs(lon) <= 180
), neighbours AS (
    SELECT
        a.city AS origin, b.city, b.city_id,
        2 * 6371 * asin(sqrt(least(
            1,
            sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
        ))) AS distance_km
    FROM located a, located b
    WHERE distance_km <= 15
), donors AS (
    SELECT DISTINCT ON (origin, weather_date)
        origin, weather_date AS event_date, city AS donor_city, distance_km,
        severity AS weather_severity_score
    FROM neighbours
    JOIN city_days USING (city)
    ORDER BY distance_km, city_id
)
SELECT * FROM needs LEFT JOIN donors USING (origin, event_date)
