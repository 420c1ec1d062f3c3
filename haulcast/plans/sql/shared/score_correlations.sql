-- The rounded correlations of the score and its two ingredients with delay.
-- uses: facts
SELECT feature, round_even(nullif(r, 'NaN') * 1000, 0) / 1000 AS correlation
FROM (
    SELECT
        corr(delay_minutes, delay_risk_score) AS delay_risk_score,
        corr(delay_minutes, weather_severity_score) AS weather_severity_score,
        corr(delay_minutes, route_difficulty_index) AS route_difficulty_index
    FROM facts
) UNPIVOT INCLUDE NULLS (r FOR feature IN (COLUMNS(*)))
