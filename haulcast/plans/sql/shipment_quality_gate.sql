WITH broken AS (
    SELECT
        regexp_full_match(shipment_id, '[0-9a-f]{8}') IS NOT TRUE AS bad_id,
        regexp_full_match(truck_id, 'TRK-[0-9]+') IS NOT TRUE AS bad_truck,
        (event_date = event_timestamp::DATE) IS NOT TRUE AS bad_date,
        (origin IN (SELECT city FROM cities)) IS NOT TRUE AS unknown_origin,
        (destination IN (SELECT city FROM cities)) IS NOT TRUE AS unknown_destination,
        (route_difficulty_index BETWEEN 1 AND 5) IS NOT TRUE AS bad_difficulty,
        (delay_minutes >= 0) IS NOT TRUE AS bad_delay
    FROM shipments
), counts AS (
    SELECT count(nullif(COLUMNS(*), false))
    FROM (SELECT *, greatest(*COLUMNS(*)) AS "any" FROM broken)
)
SELECT *, failed_rows / nullif((SELECT count(*) FROM shipments), 0) AS failed_share
FROM counts UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(*)))
