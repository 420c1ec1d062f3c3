-- uses: score_correlations
SELECT *, row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature) AS rank_no
FROM score_correlations
ORDER BY rank_no
