-- uses: facts
SELECT DISTINCT ON (origin, event_date)
    origin, event_date,
    count(*) OVER (PARTITION BY origin, event_date) AS day_facts,
    count(*) OVER period AS window_facts,
    avg(delay_minutes) OVER period AS avg_delay_mins,
    avg(delay_risk_score) OVER period AS avg_risk_score,
    100 * avg(is_delayed::INT) OVER period AS delayed_percentage
FROM facts
WINDOW period AS (PARTITION BY origin ORDER BY event_date RANGE INTERVAL 30 DAYS PRECEDING)
