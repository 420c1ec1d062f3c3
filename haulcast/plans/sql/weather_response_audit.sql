-- uses: parsed_responses, readings
SELECT
    response_id, p.run_date, p.city, status_code, outcome,
    count(weather_date) AS day_count,
    coalesce(sum(filled_values), 0)::INT AS null_values
FROM parsed_responses p
LEFT JOIN readings USING (response_id)
GROUP BY ALL
