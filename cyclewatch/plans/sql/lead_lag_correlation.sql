WITH measures AS (FROM ${dashboard_monthly}),
targets AS (
    SELECT economy_id, observation_date, lead_months::INT AS lead_months,
        unnest(['gdp_growth_yoy', 'industrial_prod_yoy', 'unemployment_rate']) AS target,
        unnest([gdp_growth_yoy, industrial_prod_yoy, unemployment_rate]) AS number
    FROM measures, range(25) leads (lead_months)
)
SELECT later.economy_id, target, lead_months, count(yield_curve_spread + number) AS n_months,
    nullif(corr(yield_curve_spread, number), 'nan') AS correlation
FROM targets later LEFT JOIN measures earlier ON earlier.economy_id = later.economy_id
    AND earlier.observation_date = later.observation_date - to_months(lead_months)
GROUP BY ALL
