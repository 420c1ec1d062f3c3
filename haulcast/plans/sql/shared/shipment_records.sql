-- Each archived shipment record, typed if it is accepted.
-- uses: csv_fields
WITH judged AS (
    SELECT
        line_id, file_name,
        CASE
            WHEN len(fields) IS DISTINCT FROM 8 THEN 'bad_shape'
            WHEN strftime(try_cast(fields[2] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                    IS DISTINCT FROM fields[2]
                OR strftime(try_cast(fields[3] AS DATE), '%Y-%m-%d') IS DISTINCT FROM fields[3]
                OR [] <> list_filter(fields[7:8], lambda n: n IS NOT NULL AND NOT (
                    regexp_full_match(n, '[+-]?[0-9]+') AND try_cast(n AS INT) IS NOT NULL
                ))
                THEN 'bad_value'
        END AS reject_reason,
        if(reject_reason IS NULL, fields, NULL) AS good
    FROM csv_fields
    WHERE archive = 'shipments'
)
SELECT
    line_id, file_name, reject_reason,
    good[1] AS shipment_id, good[2]::TIMESTAMP AS event_timestamp, good[3]::DATE AS event_date,
    good[4] AS truck_id, good[5] AS origin, good[6] AS destination,
    good[7]::INT AS route_difficulty_index, good[8]::INT AS delay_minutes
FROM judged
