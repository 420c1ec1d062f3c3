-- uses: facts
WITH counts AS (
    SELECT delay_risk_score AS score, is_delayed, count(*) AS n
    FROM facts
    WHERE delay_risk_score IS NOT NULL
    GROUP BY ALL
)
SELECT
    threshold,
    sum(if(score >= threshold AND is_delayed, n, 0))::BIGINT AS true_pos,
    sum(if(score >= threshold AND NOT is_delayed, n, 0))::BIGINT AS false_pos,
    sum(if(score < threshold AND is_delayed, n, 0))::BIGINT AS false_neg,
    sum(if(score < threshold AND NOT is_delayed, n, 0))::BIGINT AS true_neg,
    true_pos / (true_pos + false_pos) AS precision_rate,
    true_pos / nullif(true_pos + false_neg, 0) AS recall_rate,
    (
        SELECT sum(a.n * b.n * (sign(a.score - b.score) + 1) / 2) / sum(a.n * b.n)
        FROM counts a, counts b
        WHERE a.is_delayed AND NOT b.is_delayed
    ) AS auc
FROM counts, (SELECT DISTINCT score AS threshold FROM counts)
GROUP BY threshold
