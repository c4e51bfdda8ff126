-- Every measure by economy and exact date, with the indicators of the series that report then.
SELECT economy_id, observation_date,
    max(yoy_change) FILTER (indicator = 'GDP') AS gdp_growth_yoy,
    max(value) FILTER (indicator = 'UNRATE') AS unemployment_rate,
    max(yoy_change) FILTER (indicator = 'CPIAUCSL') AS inflation_yoy,
    max(value) FILTER (indicator = 'FEDFUNDS') AS fed_funds_rate,
    max(value) FILTER (indicator = 'UMCSENT') AS consumer_sentiment,
    max(value) FILTER (indicator = 'HOUST') AS housing_starts,
    max(yoy_change) FILTER (indicator = 'RSXFS') AS retail_sales_yoy,
    max(yoy_change) FILTER (indicator = 'INDPRO') AS industrial_prod_yoy,
    max(value) FILTER (indicator = 'T10Y2Y') AS yield_curve_spread,
    max(value) FILTER (indicator = 'ICSA') AS jobless_claims,
    max(yoy_change) FILTER (indicator = 'PCEPI') AS pce_yoy,
    max(mom_change) FILTER (indicator = 'PAYEMS') AS payroll_mom,
    list(indicator) AS reporting
FROM metrics JOIN series_catalog USING (series_id)
GROUP BY economy_id, observation_date
