-- uses: readings
SELECT
    shipment_id, event_timestamp, origin, response_id, fetched_at, weather_severity_score,
    round(0.2e0 * weather_severity_score + 0.8e0 * route_difficulty_index, 2) AS delay_risk_score
FROM shipments
JOIN readings ON city = origin AND weather_date = event_date
WHERE fetched_at BETWEEN event_timestamp - INTERVAL 24 HOURS AND event_timestamp + INTERVAL 24 HOURS
