WITH matched AS (
    SELECT
        event_date,
        (SELECT count(*) FROM weather_daily WHERE city = origin AND weather_date = event_date) AS n
    FROM shipments
)
SELECT
    event_date,
    count(*) AS shipment_rows,
    count(*) FILTER (n > 0) AS matched_rows,
    count(*) FILTER (n = 0) AS dropped_rows,
    sum(n)::BIGINT AS fact_rows,
    fact_rows - matched_rows AS surplus_rows
FROM matched
GROUP BY event_date
