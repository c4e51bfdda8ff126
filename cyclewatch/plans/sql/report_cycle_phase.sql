WITH measures AS (FROM ${pivot_single_row} LEFT JOIN ${latest_date} USING (economy_id))
SELECT economy_id, anchor_date, phase, round(gdp_growth_yoy, 2)::DECIMAL(10, 2) AS gdp_growth_yoy,
    round(unemployment_rate, 1)::DECIMAL(15, 1) AS unemployment_rate,
    round(inflation_yoy, 2)::DECIMAL(10, 2) AS inflation_yoy,
    round(yield_curve_spread, 2)::DECIMAL(15, 2) AS yield_curve_spread,
    round(consumer_sentiment, 1)::DECIMAL(15, 1) AS consumer_sentiment
FROM ${phase_labels}
