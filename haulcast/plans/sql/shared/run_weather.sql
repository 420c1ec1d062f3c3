-- For each run, the readings of each city's last usable response.
-- uses: readings
SELECT *
FROM readings
QUALIFY 1 = rank() OVER (PARTITION BY run_date, city ORDER BY fetched_at DESC, response_id DESC)
