-- uses: facts
SELECT
    origin, risk_bucket,
    count(*) AS fact_count,
    quantile_disc(delay_minutes, 0.5) AS p50_delay,
    quantile_disc(delay_minutes, 0.9) AS p90_delay,
    quantile_disc(delay_minutes, 0.99) AS p99_delay
FROM facts
WHERE delay_minutes IS NOT NULL
GROUP BY risk_bucket, ROLLUP (origin)
