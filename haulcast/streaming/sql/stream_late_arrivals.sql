SELECT
    event_date,
    landed_at::DATE - event_date AS days_late,
    count(*) AS shipment_rows,
    floor(max(epoch_us(landed_at) - epoch_us(event_timestamp)) / 1e6)::BIGINT AS max_lag_seconds
FROM shipments
WHERE event_date IS NOT NULL
GROUP BY ALL
