-- uses: facts
SELECT
    event_date,
    count(*) FILTER (landed_at < TIMESTAMP '2024-03-01') AS facts_before,
    count(*) AS facts_after,
    facts_after > facts_before AS touched,
    coalesce(sum(delay_risk_score), 0) AS score_sum
FROM facts
GROUP BY event_date
