-- uses: scored_delays
SELECT
    truck_id,
    count(*) AS fact_count,
    avg(delay_minutes) AS avg_delay_mins,
    avg(usual) AS expected_delay_mins,
    avg(delay_minutes) - avg(usual) AS excess_mins
FROM (SELECT *, avg(delay_minutes) OVER (PARTITION BY score) AS usual FROM scored_delays)
WHERE truck_id IS NOT NULL
GROUP BY truck_id
