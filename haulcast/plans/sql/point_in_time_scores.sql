-- uses: readings
SELECT DISTINCT ON (row_no)
    shipment_id, event_timestamp, origin, delay_minutes, response_id, weather_severity_score,
    round(0.2e0 * weather_severity_score + 0.8e0 * route_difficulty_index, 2) AS delay_risk_score
FROM (SELECT *, row_number() OVER () AS row_no FROM shipments)
JOIN readings ON city = origin AND weather_date = event_date AND fetched_at <= event_timestamp
ORDER BY fetched_at DESC, response_id DESC
