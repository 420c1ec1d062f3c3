-- uses: city_days
WITH severe AS (
    SELECT *, weather_date - row_number() OVER (PARTITION BY city ORDER BY weather_date)::INT AS run
    FROM city_days
    WHERE severity >= 4
)
SELECT
    city,
    min(weather_date) AS spell_start,
    max(weather_date) AS spell_end,
    count(DISTINCT weather_date) AS spell_days,
    max(severity) AS peak_severity,
    count(origin) AS shipment_rows,
    avg(delay_minutes) AS avg_delay_mins
FROM severe
LEFT JOIN shipments ON origin = city AND event_date = weather_date
GROUP BY city, run
