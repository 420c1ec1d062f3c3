SELECT
    shipment_id, event_timestamp, event_date, origin,
    CASE
        WHEN origin IS NULL OR event_date IS NULL THEN 'missing_key'
        WHEN origin NOT IN (SELECT city FROM cities) THEN 'unknown_city'
        WHEN 0 = (SELECT count(weather_date) FROM weather_daily WHERE city = origin)
            THEN 'no_weather'
        WHEN event_date < (SELECT min(weather_date) FROM weather_daily WHERE city = origin)
            OR event_date > (SELECT max(weather_date) FROM weather_daily WHERE city = origin)
            THEN 'outside_range'
        ELSE 'gap'
    END AS reason
FROM shipments
WHERE NOT EXISTS (SELECT 1 FROM weather_daily WHERE city = origin AND weather_date = event_date)
