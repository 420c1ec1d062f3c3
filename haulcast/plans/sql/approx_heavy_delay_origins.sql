SELECT origin, count(*) AS delayed_estimate, sum(count(*)) OVER ()::BIGINT AS total_delayed
FROM shipments
WHERE origin IS NOT NULL AND delay_minutes > 15
GROUP BY origin
QUALIFY delayed_estimate >= 0.001 * total_delayed
