-- Each archived weather record, typed and graded if it is accepted.
-- uses: csv_fields
WITH judged AS (
    SELECT
        line_id,
        CASE
            WHEN len(fields) IS DISTINCT FROM 5 THEN 'bad_shape'
            WHEN strftime(try_cast(fields[2] AS DATE), '%Y-%m-%d') IS DISTINCT FROM fields[2]
                OR [] <> list_filter(fields[3:5], lambda n: NOT (
                    regexp_full_match(n, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                    AND coalesce(isfinite(try_cast(n AS DOUBLE)), n IS NULL)
                ))
                THEN 'bad_value'
        END AS reject_reason,
        if(reject_reason IS NULL, fields, NULL) AS good
    FROM csv_fields
    WHERE archive = 'weather'
), typed AS (
    SELECT
        line_id, reject_reason, good[1] AS city, good[2]::DATE AS weather_date,
        good[3]::DOUBLE AS precipitation_mm, good[4]::DOUBLE AS max_wind_kmh,
        good[5]::DOUBLE AS max_temp_c
    FROM judged
)
SELECT
    *,
    1 + greatest(
        len(list_filter([0, 5, 10, 20], lambda mm: precipitation_mm > mm)),
        len(list_filter([15, 25, 40, 60], lambda kmh: max_wind_kmh > kmh))
    ) AS weather_severity_score
FROM typed
