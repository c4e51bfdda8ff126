WITH numbers AS (
    UNPIVOT ${dashboard_wide}
    ON gdp_growth_yoy, unemployment_rate, inflation_yoy, fed_funds_rate, yield_curve_spread
    INTO NAME measure VALUE current_value
)
SELECT economy_id, measure, observation_date AS as_of_date, current_value,
    lead(observation_date) OVER newest AS previous_date, lead(current_value) OVER newest AS previous_value,
    (current_value - previous_value)::DECIMAL(16, 4) AS difference,
    CASE sign(difference) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END AS trend
FROM numbers
WINDOW newest AS (PARTITION BY economy_id, measure ORDER BY observation_date DESC)
QUALIFY row_number() OVER newest = 1
