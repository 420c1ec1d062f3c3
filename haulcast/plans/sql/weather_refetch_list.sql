-- uses: readings
WITH latest AS (
    SELECT * FROM weather_responses WHERE run_date = (SELECT max(run_date) FROM weather_responses)
)
SELECT
    city,
    (SELECT count(DISTINCT response_id) FROM latest WHERE latest.city = c.city) AS attempts,
    (
        SELECT last(status_code ORDER BY fetched_at, response_id)
        FROM latest WHERE latest.city = c.city
    ) AS last_status_code,
    (SELECT max(run_date) FROM readings WHERE readings.city = c.city) AS last_good_run
FROM cities c
WHERE city NOT IN (SELECT city FROM readings WHERE run_date IN (SELECT run_date FROM latest))
