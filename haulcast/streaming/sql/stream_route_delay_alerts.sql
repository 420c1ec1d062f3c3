-- A report raises an alert if it and the four before it are delayed, and the fifth before is not.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY origin, destination
            ORDER BY landed_at, event_timestamp NULLS FIRST, shipment_id NULLS FIRST, delay_minutes
        ) AS place
    FROM shipments
    WHERE origin IS NOT NULL AND destination IS NOT NULL AND delay_minutes IS NOT NULL
), fifths AS (
    SELECT *, sum(delay_minutes) OVER (route ROWS 4 PRECEDING)::BIGINT AS delay_sum
    FROM numbered
    WINDOW route AS (PARTITION BY origin, destination ORDER BY place)
    QUALIFY count(*) FILTER (delay_minutes > 15) OVER (route ROWS 4 PRECEDING) = 5
        AND lag(delay_minutes, 5, 0) OVER route <= 15
)
SELECT
    origin, destination,
    row_number() OVER (PARTITION BY origin, destination ORDER BY place) AS alert_no,
    landed_at AS raised_at, shipment_id, delay_sum
FROM fifths
