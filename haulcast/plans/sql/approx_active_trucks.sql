-- The exact counts, which the sketches give for up to 8,192 trucks.
WITH departures AS (
    SELECT origin, event_date, truck_id FROM shipments WHERE truck_id IS NOT NULL
)
SELECT
    origin, day AS event_date,
    count(*) FILTER (d.event_date = day) AS day_rows,
    count(DISTINCT truck_id) FILTER (d.event_date = day) AS day_trucks,
    count(DISTINCT truck_id) AS window_trucks
FROM (SELECT DISTINCT origin, event_date AS day FROM departures)
JOIN departures d USING (origin)
WHERE d.event_date BETWEEN day - 30 AND day
GROUP BY origin, day
