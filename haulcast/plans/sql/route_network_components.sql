WITH RECURSIVE links AS (
    SELECT origin AS a, destination AS b, difficulty FROM routes
    UNION
    SELECT destination, origin, difficulty FROM routes
), reach(city, other, is_easy) AS (
    SELECT city, city, true FROM (SELECT city FROM cities UNION SELECT a FROM links)
    UNION
    SELECT city, b, is_easy AND difficulty <= 3 FROM reach JOIN links ON a = other
)
SELECT
    city,
    min(other) AS network,
    count(DISTINCT other) AS network_size,
    min(other) FILTER (is_easy) AS easy_network,
    count(*) FILTER (is_easy) AS easy_network_size
FROM reach
GROUP BY city
