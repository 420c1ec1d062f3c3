-- uses: scored_delays
SELECT delay_risk_score, delay_minutes, count(*) AS fact_count FROM scored_delays GROUP BY ALL
