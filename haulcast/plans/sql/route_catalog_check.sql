WITH listed AS (
    SELECT origin, destination, count(*) AS entries, arg_max(difficulty, route_id) AS difficulty
    FROM routes
    GROUP BY ALL
)
SELECT
    origin, destination,
    CASE WHEN entries IS NULL THEN 'unlisted' WHEN count(landed_at) = 0 THEN 'unused' ELSE 'used'
    END AS state,
    coalesce(entries, 0) AS catalog_rows,
    count(landed_at) AS shipment_rows,
    difficulty,
    count(*) FILTER (route_difficulty_index <> difficulty) AS mismatch_rows
FROM listed
FULL JOIN shipments USING (origin, destination)
WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY origin, destination, entries, difficulty
