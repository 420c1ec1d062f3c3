-- uses: facts
SELECT
    route_difficulty_index,
    count(*) AS fact_count,
    avg(delay_minutes) FILTER (weather_severity_score = 1) AS avg_delay_1,
    avg(delay_minutes) FILTER (weather_severity_score = 2) AS avg_delay_2,
    avg(delay_minutes) FILTER (weather_severity_score = 3) AS avg_delay_3,
    avg(delay_minutes) FILTER (weather_severity_score = 4) AS avg_delay_4,
    avg(delay_minutes) FILTER (weather_severity_score = 5) AS avg_delay_5
FROM facts
GROUP BY ALL
