-- The variance of the fit sums each fact's squared residual times its squared weight in the fit.
-- uses: scored_delays
WITH line AS (
    SELECT
        count(*) AS n, avg(score) AS mean, regr_sxx(delay_minutes, score) AS sxx,
        regr_slope(delay_minutes, score) AS slope,
        regr_intercept(delay_minutes, score) AS intercept,
        min(score) AS low, max(score) AS high
    FROM scored_delays
    HAVING low < high
), points AS (
    SELECT *, low + (high - low) * point_no / 99 AS x, intercept + slope * x AS fit
    FROM line, range(100) grid(point_no)
), errors AS (
    SELECT
        point_no, x, fit,
        1.959963984540054 * sqrt(sum(
            ((1 / n + (x - mean) * (score - mean) / sxx)
            * (delay_minutes - intercept - slope * score)) ** 2
        )) AS margin
    FROM points, scored_delays
    GROUP BY ALL
)
SELECT point_no, x AS score, fit, fit - margin AS lower_bound, fit + margin AS upper_bound
FROM errors
