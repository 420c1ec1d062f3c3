-- uses: city_days, last_readings
SELECT
    if(severity IS NULL, 'insert', 'update') AS change_type,
    shipment_id, event_timestamp, origin,
    severity AS old_severity,
    weather_severity_score AS new_severity,
    round(0.2e0 * old_severity + 0.8e0 * route_difficulty_index, 2) AS old_score,
    round(0.2e0 * new_severity + 0.8e0 * route_difficulty_index, 2) AS new_score
FROM shipments
JOIN last_readings r ON r.city = origin AND r.weather_date = event_date
LEFT JOIN city_days d ON d.city = origin AND d.weather_date = event_date
WHERE severity IS DISTINCT FROM weather_severity_score
