-- uses: feature_values
WITH pairs AS (
    SELECT f.name AS feature, f.value AS x, delay_minutes AS y, x + y IS NOT NULL AS used
    FROM (SELECT delay_minutes, unnest(features[2:]) AS f FROM feature_values)
), ranked AS (
    SELECT
        feature, used,
        (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM pairs
    WINDOW
        by_x AS (PARTITION BY feature, used ORDER BY x),
        by_y AS (PARTITION BY feature, used ORDER BY y)
)
SELECT
    feature,
    count(*) FILTER (used) AS pair_count,
    nullif(corr(x_rank, y_rank) FILTER (used), 'NaN') AS spearman
FROM ranked
GROUP BY ALL
