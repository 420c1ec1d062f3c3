WITH fences AS (
    SELECT
        origin, destination,
        4 * quantile_cont(delay_minutes, 0.75) - 3 * quantile_cont(delay_minutes, 0.25) AS fence
    FROM shipments
    GROUP BY ALL
    HAVING count(delay_minutes) >= 20
)
SELECT shipment_id, event_timestamp, origin, destination, delay_minutes, fence
FROM shipments
JOIN fences USING (origin, destination)
WHERE delay_minutes > fence
