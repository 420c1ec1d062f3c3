-- Each fact's features as a list of names and finite values, and one such list without values.
-- uses: facts
SELECT
    delay_minutes,
    list_transform(
        list_zip(
            [
                'delay_minutes', 'delay_risk_score', 'weather_severity_score',
                'route_difficulty_index', 'precipitation_mm', 'max_wind_kmh', 'max_temp_c'
            ],
            [
                delay_minutes, delay_risk_score, weather_severity_score,
                route_difficulty_index, precipitation_mm, max_wind_kmh, max_temp_c
            ]
        ),
        lambda pair: {'name': pair[1], 'value': if(isfinite(pair[2]), pair[2], NULL)}
    ) AS features
FROM (SELECT * FROM facts UNION ALL BY NAME SELECT NULL AS delay_minutes)
