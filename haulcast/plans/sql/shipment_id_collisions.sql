SELECT
    shipment_id,
    count(*) AS row_count,
    count(DISTINCT [event_timestamp]) AS trip_count,
    count(DISTINCT (
        event_timestamp, event_date, truck_id, origin, destination, route_difficulty_index,
        delay_minutes
    )) AS version_count,
    CASE WHEN trip_count > 1 THEN 'collision' WHEN version_count > 1 THEN 'correction' ELSE 'repeat'
    END AS kind,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at
FROM shipments
WHERE shipment_id IS NOT NULL
GROUP BY shipment_id
HAVING count(*) > 1
