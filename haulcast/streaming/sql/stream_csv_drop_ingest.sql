-- uses: shipment_records
SELECT
    file_name,
    count(*) - count(reject_reason) AS accepted_rows,
    count(reject_reason) AS rejected_rows,
    min(event_date) AS first_event_date,
    max(event_date) AS last_event_date,
    coalesce(sum(delay_minutes), 0)::BIGINT AS delay_sum
FROM shipment_records
GROUP BY file_name
