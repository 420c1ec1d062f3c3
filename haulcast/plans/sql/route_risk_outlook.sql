-- uses: last_readings
SELECT
    route_id, origin, destination, weather_date AS outlook_date, weather_severity_score,
    round(0.2e0 * weather_severity_score + 0.8e0 * difficulty, 2) AS delay_risk_score,
    CASE
        WHEN delay_risk_score < 2.5 THEN '1 - Low Risk'
        WHEN delay_risk_score < 3.8 THEN '2 - Medium Risk'
        ELSE '3 - High Risk'
    END AS risk_bucket
FROM routes
JOIN last_readings ON city = origin
WHERE weather_date = (SELECT max(run_date) FROM weather_responses)
