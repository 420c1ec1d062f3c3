-- The facts that have both a score and a delay.
-- uses: facts
SELECT *, delay_risk_score AS score
FROM facts
WHERE delay_risk_score IS NOT NULL AND delay_minutes IS NOT NULL
