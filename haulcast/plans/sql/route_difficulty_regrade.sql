WITH roads AS (
    SELECT
        origin, destination, difficulty,
        count(delay_minutes) AS delay_count, coalesce(sum(delay_minutes), 0) AS delay_sum
    FROM (SELECT DISTINCT ON (origin, destination) * FROM routes ORDER BY route_id DESC)
    LEFT JOIN shipments USING (origin, destination)
    GROUP BY ALL
), grades AS (
    SELECT difficulty AS grade, sum(delay_sum) / sum(delay_count) AS mean
    FROM roads
    WHERE delay_count > 0
    GROUP BY ALL
), expected AS (
    SELECT roads.* EXCLUDE (delay_sum), (delay_sum + 20 * mean) / (delay_count + 20) AS minutes
    FROM roads
    LEFT JOIN grades ON grade = difficulty
)
SELECT DISTINCT ON (origin, destination)
    origin, destination, difficulty, delay_count,
    minutes AS expected_delay_mins,
    coalesce(grade, difficulty) AS learned_difficulty
FROM expected
LEFT JOIN grades ON minutes IS NOT NULL
ORDER BY abs(mean - minutes), grade <> difficulty, grade
