-- The fields of each archived CSV record, empty ones null. The list is null if quoting is broken.
WITH lines AS (
    SELECT 'shipments' AS archive, * FROM shipment_csv
    UNION ALL
    SELECT 'weather', * FROM weather_csv
)
SELECT
    archive, line_id, file_name,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)*') THEN
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        )
    END AS fields
FROM lines
WHERE line_no > 1 AND line_text <> ''
