-- Count, mean delay and delayed share of each risk bucket.
-- uses: facts
SELECT
    risk_bucket,
    count(shipment_id) AS shipment_count,
    round_even(avg(delay_minutes) * 100, 0) / 100 AS avg_delay_mins,
    round_even(avg(is_delayed::INT) * 100 * 100, 0) / 100 AS delayed_percentage
FROM facts
GROUP BY ALL
