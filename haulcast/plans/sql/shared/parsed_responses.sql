-- Each distinct response with its dates, its three lists of JSON entries and its outcome.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM (SELECT DISTINCT * FROM weather_responses)
), lists AS (
    SELECT
        *,
        json_extract_string(document, '$.daily.time[*]') AS days,
        json_extract(document, '$.daily.precipitation_sum[*]')[:len(days)] AS rain,
        json_extract(document, '$.daily.wind_speed_10m_max[*]')[:len(days)] AS wind,
        json_extract(document, '$.daily.temperature_2m_max[*]')[:len(days)] AS warmth
    FROM documents
)
SELECT
    *,
    CASE
        WHEN status_code IS NULL THEN 'no_answer'
        WHEN status_code <> 200 THEN 'rejected'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
        WHEN json_type(document, '$.daily') <> 'OBJECT'
            OR json_type(document, '$.daily.time') <> 'ARRAY'
            OR len(days) <> list_unique(
                list_filter(days, lambda d: strftime(try_cast(d AS DATE), '%Y-%m-%d') = d)
            )
            OR 3 * len(days) <> len(list_filter(
                rain || wind || warmth,
                lambda v: coalesce(json_type(v), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
            ))
            THEN 'malformed'
        WHEN len(days) = 0 THEN 'empty'
        ELSE 'ok'
    END AS outcome
FROM lists
