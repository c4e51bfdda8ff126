SELECT economy_id, observation_date, round(unemployment_rate, 1)::DECIMAL(15, 1) AS unemployment,
    round(jobless_claims, 0)::DECIMAL(15, 0) AS weekly_claims,
    round(payroll_mom, 2)::DECIMAL(10, 2) AS payroll_mom,
    CASE WHEN unemployment_rate < 4 AND jobless_claims < 250000 THEN '🟢 Strong'
        WHEN unemployment_rate < 5 AND jobless_claims < 300000 THEN '🟡 Moderate'
        ELSE '🔴 Weak' END AS labor_market
FROM ${require_anchor}
WHERE year(observation_date) >= 2020
QUALIFY row_number() OVER (PARTITION BY economy_id ORDER BY observation_date DESC) <= 24
