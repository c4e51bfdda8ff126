WITH measures AS (FROM ${dashboard_monthly})
SELECT economy_id, observation_date, phase, (fed_funds_rate - inflation_yoy)::DECIMAL(20, 8) AS real_rate
FROM ${phase_labels}
