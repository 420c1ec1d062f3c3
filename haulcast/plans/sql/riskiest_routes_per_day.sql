-- uses: facts
SELECT
    event_date,
    row_number() OVER (
        PARTITION BY event_date
        ORDER BY max(delay_risk_score) DESC, count(*) DESC, origin, destination
    ) AS rank_no,
    origin, destination,
    max(delay_risk_score) AS max_risk_score,
    count(*) AS fact_count
FROM facts
WHERE delay_risk_score IS NOT NULL AND destination IS NOT NULL
GROUP BY event_date, origin, destination
QUALIFY rank_no <= 10
