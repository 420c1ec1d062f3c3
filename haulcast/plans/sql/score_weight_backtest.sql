-- uses: scored_delays
WITH blends AS (
    SELECT
        date_trunc('week', event_date)::DATE AS week, w, delay_minutes AS y,
        w * weather_severity_score + (100 - w) * route_difficulty_index AS x
    FROM scored_delays, range(0, 101, 5) percents(w)
), trials AS (
    SELECT
        week_start,
        w AS weather_percent,
        nullif(corr(y, x) FILTER (week < week_start), 'NaN') AS train_correlation,
        nullif(corr(y, x) FILTER (week = week_start), 'NaN') AS test_correlation
    FROM blends, (SELECT DISTINCT week AS week_start FROM blends)
    GROUP BY ALL
)
SELECT DISTINCT ON (t.week_start) t.*, d.test_correlation AS default_correlation
FROM trials t
JOIN trials d ON d.week_start = t.week_start AND d.weather_percent = 20
WHERE t.train_correlation IS NOT NULL
ORDER BY round(t.train_correlation, 6) DESC, t.weather_percent
