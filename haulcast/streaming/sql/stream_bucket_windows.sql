-- uses: facts
SELECT
    time_bucket(INTERVAL 6 HOURS, event_timestamp) - to_hours(earlier) AS window_start,
    risk_bucket,
    count(*) AS fact_count,
    count(*) FILTER (is_delayed) AS delayed_count,
    avg(delay_minutes) AS avg_delay_mins
FROM facts, range(0, 24, 6) steps(earlier)
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
