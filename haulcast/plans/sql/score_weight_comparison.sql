-- uses: facts
WITH weightings AS (
    SELECT
        w AS weather_percent,
        100 - w AS route_percent,
        round_even(1000 * nullif(
            corr(delay_minutes, w * weather_severity_score + (100 - w) * route_difficulty_index),
            'NaN'
        ), 0) / 1000 AS correlation
    FROM range(0, 101, 10) percents(w)
    LEFT JOIN facts ON true
    GROUP BY w
)
SELECT *, row_number() OVER (ORDER BY correlation DESC NULLS LAST, weather_percent) AS rank_no
FROM weightings
