-- uses: scored_delays
WITH cuts AS (
    SELECT DISTINCT score FROM scored_delays WHERE score > (SELECT min(score) FROM scored_delays)
), buckets AS (
    SELECT
        low.score AS low_cut, high.score AS high_cut,
        (f.score >= low.score)::INT + (f.score >= high.score)::INT AS bucket,
        count(*) AS n, avg(delay_minutes) AS mean
    FROM cuts low, cuts high, scored_delays f
    WHERE low.score < high.score
    GROUP BY ALL
), shares AS (
    SELECT
        low_cut, high_cut,
        max(n) FILTER (bucket = 0) AS low_count,
        max(n) FILTER (bucket = 1) AS medium_count,
        max(n) FILTER (bucket = 2) AS high_count,
        sum(n * (mean - (SELECT avg(delay_minutes) FROM scored_delays)) ** 2)
            / (SELECT nullif(var_pop(delay_minutes) * count(*), 0) FROM scored_delays)
            AS explained_share
    FROM buckets
    GROUP BY low_cut, high_cut
)
SELECT *, row_number() OVER (ORDER BY round(explained_share, 9) DESC, low_cut, high_cut) AS rank_no
FROM shares
