-- uses: facts
WITH scored AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, delay_risk_score AS score, *
    FROM facts
    WHERE delay_risk_score IS NOT NULL
), shares AS (
    SELECT week_start, score, count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share
    FROM scored
    GROUP BY week_start, score
), shifts AS (
    SELECT week_start, sum(abs(coalesce(share, 0) - coalesce(earlier, 0))) / 2 AS score_shift
    FROM shares
    FULL JOIN (SELECT week_start + 7 AS week_start, score, share AS earlier FROM shares)
        USING (week_start, score)
    GROUP BY week_start
    HAVING count(earlier) > 0
)
SELECT
    week_start,
    count(*) AS fact_count,
    avg(score) AS avg_risk_score,
    nullif(corr(delay_minutes, score), 'NaN') AS correlation,
    score_shift
FROM scored
LEFT JOIN shifts USING (week_start)
GROUP BY ALL
