-- uses: facts
SELECT
    origin, destination,
    count(*) AS fact_count,
    count(DISTINCT truck_id) AS truck_count,
    avg(delay_minutes) AS avg_delay_mins,
    quantile_cont(delay_minutes, 0.5) AS median_delay_mins,
    quantile_cont(delay_minutes, 0.9) AS p90_delay_mins,
    100 * avg(is_delayed::INT) AS delayed_percentage,
    avg(delay_risk_score) AS avg_risk_score
FROM facts
GROUP BY ALL
