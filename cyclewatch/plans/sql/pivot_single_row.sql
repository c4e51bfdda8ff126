WITH newest AS (
    FROM ${require_anchor}
    QUALIFY observation_date = max(observation_date) OVER (PARTITION BY economy_id)
)
SELECT economy_id, gdp_growth_yoy, unemployment_rate, inflation_yoy, yield_curve_spread, consumer_sentiment
FROM (SELECT DISTINCT economy_id FROM series_catalog) LEFT JOIN newest USING (economy_id)
