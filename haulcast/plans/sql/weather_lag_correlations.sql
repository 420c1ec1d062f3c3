-- uses: city_days
SELECT
    lag_days,
    regr_count(delay_minutes, severity) AS pair_count,
    nullif(corr(delay_minutes, severity), 'NaN') AS correlation
FROM range(8) lags(lag_days)
LEFT JOIN shipments ON true
LEFT JOIN city_days ON city = origin AND weather_date = event_date - lag_days::INT
GROUP BY ALL
