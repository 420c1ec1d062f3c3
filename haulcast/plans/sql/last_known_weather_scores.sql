-- uses: city_days
SELECT DISTINCT ON (row_no)
    shipment_id, event_timestamp, event_date, origin,
    event_date - weather_date AS weather_age_days,
    severity AS weather_severity_score,
    round(0.2e0 * severity + 0.8e0 * route_difficulty_index, 2) AS delay_risk_score
FROM (SELECT *, row_number() OVER () AS row_no FROM shipments)
LEFT JOIN city_days ON city = origin AND weather_date BETWEEN event_date - 3 AND event_date
ORDER BY weather_date DESC
