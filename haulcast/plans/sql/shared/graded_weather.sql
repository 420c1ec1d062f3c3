-- Every stored weather row with its severity: one level above calm per limit exceeded.
SELECT
    *,
    1 + greatest(
        len(list_filter([0, 5, 10, 20], lambda mm: precipitation_mm > mm)),
        len(list_filter([15, 25, 40, 60], lambda kmh: max_wind_kmh > kmh))
    ) AS weather_severity_score
FROM weather_daily
