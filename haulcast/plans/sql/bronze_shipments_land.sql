SELECT
    nullif(shipment_id, '') AS shipment_id,
    date_trunc('second', s.event_timestamp) AS event_timestamp,
    coalesce(s.event_timestamp::DATE, event_date) AS event_date,
    nullif(truck_id, '') AS truck_id,
    nullif(origin, '') AS origin,
    nullif(destination, '') AS destination,
    route_difficulty_index,
    delay_minutes
FROM shipments s
