WITH calendar AS (
    SELECT unnest(generate_series(min(weather_date), max(weather_date), INTERVAL 1 DAY))::DATE
        AS day
    FROM weather_daily
), missing AS (
    SELECT *, day - row_number() OVER (PARTITION BY city ORDER BY day)::INT AS run
    FROM (
        SELECT city, day FROM cities, calendar
        EXCEPT
        SELECT city, weather_date FROM weather_daily
    )
)
SELECT
    city, min(day) AS gap_start, max(day) AS gap_end,
    count(DISTINCT day) AS gap_days, count(origin) AS shipment_rows
FROM missing
LEFT JOIN shipments ON origin = city AND event_date = day
GROUP BY city, run
