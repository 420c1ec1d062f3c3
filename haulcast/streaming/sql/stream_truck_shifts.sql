WITH paused AS (
    SELECT *, event_timestamp - INTERVAL 8 HOURS > lag(event_timestamp) OVER truck AS after_rest
    FROM shipments
    WHERE truck_id IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW truck AS (PARTITION BY truck_id ORDER BY event_timestamp)
), numbered AS (
    SELECT
        *,
        count(*) FILTER (after_rest) OVER (PARTITION BY truck_id ORDER BY event_timestamp) AS n
    FROM paused
)
SELECT
    truck_id,
    min(event_timestamp) AS shift_start,
    max(event_timestamp) AS shift_end,
    count(*) AS shipment_rows,
    coalesce(sum(delay_minutes), 0)::BIGINT AS delay_sum
FROM numbered
GROUP BY truck_id, n
