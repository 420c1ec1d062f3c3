-- uses: facts
SELECT
    shipment_id, event_timestamp, truck_id, origin, destination, delay_minutes,
    weather_severity_score, route_difficulty_index, delay_risk_score
FROM facts
