-- uses: scored_delays
SELECT
    origin,
    count(*) AS fact_count,
    if(min(score) < max(score), regr_slope(delay_minutes, score), NULL) AS slope,
    if(min(score) < max(score), regr_intercept(delay_minutes, score), NULL) AS intercept,
    if(min(score) < max(score), nullif(corr(delay_minutes, score), 'NaN') ** 2, NULL) AS r_squared
FROM scored_delays
GROUP BY ROLLUP (origin)
