-- uses: csv_fields
WITH columns_of_files AS (
    SELECT DISTINCT file_name, unnest(range(1, 9)) AS column_no FROM shipment_csv
), cells AS (
    SELECT file_name, unnest(range(1, 9)) AS column_no, unnest(fields) AS v
    FROM csv_fields
    WHERE archive = 'shipments' AND len(fields) = 8
), inferred AS (
    SELECT
        file_name, column_no, count(*) AS value_count,
        CASE
            WHEN bool_and(v SIMILAR TO '[+-]?[0-9]+' AND try_cast(v AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(v SIMILAR TO '[+-]?[0-9]+' AND try_cast(v AS BIGINT) IS NOT NULL)
                THEN 'bigint'
            WHEN bool_and(v SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN 'double'
            WHEN bool_and(v IS NOT DISTINCT FROM strftime(try_cast(v AS DATE), '%Y-%m-%d'))
                THEN 'date'
            WHEN bool_and(
                v IS NOT DISTINCT FROM strftime(try_cast(v AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
            ) THEN 'timestamp'
            ELSE 'string'
        END AS inferred_type
    FROM cells
    WHERE v IS NOT NULL
    GROUP BY ALL
)
SELECT
    file_name, column_no, coalesce(value_count, 0) AS value_count, inferred_type,
    coalesce(
        ['string', 'timestamp', 'date', 'string', 'string', 'string', 'int', 'int'][column_no]
            <> inferred_type,
        false
    ) AS differs
FROM columns_of_files
LEFT JOIN inferred USING (file_name, column_no)
