SELECT DISTINCT ON (shipment_id, event_timestamp) *
FROM shipments
WHERE shipment_id IS NOT NULL AND event_timestamp IS NOT NULL
ORDER BY
    landed_at DESC, delay_minutes DESC NULLS LAST, route_difficulty_index DESC NULLS LAST,
    event_date DESC NULLS LAST, truck_id DESC NULLS LAST, origin DESC NULLS LAST,
    destination DESC NULLS LAST
