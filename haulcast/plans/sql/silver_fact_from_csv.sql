-- uses: shipment_records, weather_records
SELECT
    shipment_id, event_timestamp, truck_id, origin, destination, delay_minutes,
    weather_severity_score, route_difficulty_index,
    round(0.2e0 * weather_severity_score + 0.8e0 * route_difficulty_index, 2) AS delay_risk_score
FROM shipment_records
JOIN weather_records ON origin = city AND event_date = weather_date
