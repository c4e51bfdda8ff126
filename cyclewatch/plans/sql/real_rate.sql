SELECT economy_id, observation_date, fed_funds_rate, inflation_yoy,
    (fed_funds_rate - inflation_yoy)::DECIMAL(16, 4) AS real_rate
FROM ${daily_measures}
WHERE list_has_any(reporting, ['FEDFUNDS', 'CPIAUCSL'])
