-- uses: facts
SELECT shipment_id, event_timestamp, delay_minutes, delay_risk_score, risk_bucket, is_delayed
FROM facts
