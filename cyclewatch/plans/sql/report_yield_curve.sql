SELECT economy_id, series_id, observation_date, round(value, 2)::DECIMAL(15, 2) AS yield_spread,
    signal, round(rolling_avg_3m, 2)::DECIMAL(15, 2) AS average_3m
FROM ${latest_n} JOIN series_catalog USING (series_id)
JOIN ${curve_signals} ON value >= low AND value < high
WHERE indicator = 'T10Y2Y'
