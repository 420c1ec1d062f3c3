-- uses: facts
SELECT
    origin, month_start, risk_bucket,
    count(*) AS fact_count,
    count(DISTINCT truck_id) AS truck_count,
    count(*) FILTER (is_delayed) AS delayed_count,
    avg(delay_minutes) AS avg_delay_mins
FROM (SELECT *, date_trunc('month', event_date)::DATE AS month_start FROM facts)
GROUP BY CUBE (origin, month_start, risk_bucket)
HAVING count(*) > 0
