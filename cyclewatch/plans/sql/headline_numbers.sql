SELECT economy_id, observation_date, measure, value
FROM (
    UNPIVOT ${dashboard_monthly} ON gdp_growth_yoy, unemployment_rate, inflation_yoy, fed_funds_rate
    INTO NAME measure VALUE value
)
