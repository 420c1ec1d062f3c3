-- One graded reading per date of each usable response.
-- uses: parsed_responses
WITH entries AS (
    SELECT
        response_id, run_date, city, fetched_at,
        unnest(days)::DATE AS weather_date,
        unnest(rain)::DOUBLE AS r, unnest(wind)::DOUBLE AS w, unnest(warmth)::DOUBLE AS t
    FROM parsed_responses
    WHERE outcome = 'ok'
), filled AS (
    SELECT
        * EXCLUDE (r, w, t),
        coalesce(r, 0) AS precipitation_mm,
        coalesce(w, 0) AS max_wind_kmh,
        coalesce(t, 0) AS max_temp_c,
        3 - list_count([r, w, t]) AS filled_values
    FROM entries
)
SELECT
    *,
    1 + greatest(
        len(list_filter([0, 5, 10, 20], lambda mm: precipitation_mm > mm)),
        len(list_filter([15, 25, 40, 60], lambda kmh: max_wind_kmh > kmh))
    ) AS weather_severity_score
FROM filled
