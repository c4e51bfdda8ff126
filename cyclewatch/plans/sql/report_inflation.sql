SELECT economy_id, observation_date, round(inflation_yoy, 2)::DECIMAL(10, 2) AS cpi_yoy,
    round(pce_yoy, 2)::DECIMAL(10, 2) AS pce_yoy, round(fed_funds_rate, 2)::DECIMAL(15, 2) AS fed_funds,
    round(fed_funds_rate - inflation_yoy, 2)::DECIMAL(15, 2) AS real_rate,
    CASE WHEN inflation_yoy > 4 THEN '🔴 High Inflation'
        WHEN inflation_yoy > 2.5 THEN '🟡 Above Target'
        WHEN inflation_yoy >= 1.5 THEN '🟢 Near Target'
        ELSE '🔵 Low Inflation' END AS inflation_status
FROM ${daily_measures}
WHERE year(observation_date) >= 2020 AND inflation_yoy IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY economy_id ORDER BY observation_date DESC) <= 24
