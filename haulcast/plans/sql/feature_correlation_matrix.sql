-- uses: feature_values
SELECT
    a.name AS feature_a, b.name AS feature_b,
    count(a.value + b.value) AS pair_count,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM (SELECT a, unnest(features) AS b FROM (SELECT unnest(features) AS a, * FROM feature_values))
GROUP BY ALL
