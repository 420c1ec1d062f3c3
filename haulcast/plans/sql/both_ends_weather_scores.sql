-- uses: city_days
SELECT
    shipment_id, event_timestamp, origin, destination,
    o.severity AS origin_severity,
    d.severity AS destination_severity,
    round(0.2e0 * o.severity + 0.8e0 * route_difficulty_index, 2) AS origin_score,
    round(0.2e0 * greatest(o.severity, d.severity) + 0.8e0 * route_difficulty_index, 2)
        AS both_ends_score
FROM shipments
JOIN city_days o ON o.city = origin AND o.weather_date = event_date
LEFT JOIN city_days d ON d.city = destination AND d.weather_date = event_date
