WITH carried AS (
    SELECT economy_id, observation_date, unemployment_rate IS NOT NULL AS anchored,
        last_value(COLUMNS(* EXCLUDE (economy_id, observation_date)) IGNORE NULLS) OVER (
            PARTITION BY economy_id ORDER BY observation_date RANGE INTERVAL 92 DAYS PRECEDING)
    FROM ${dashboard_wide}
)
SELECT * EXCLUDE (anchored),
    CASE WHEN unemployment_rate < 4 AND jobless_claims < 250000 THEN '🟢 Strong'
        WHEN unemployment_rate < 5 AND jobless_claims < 300000 THEN '🟡 Moderate'
        ELSE '🔴 Weak' END AS labor_market
FROM carried WHERE anchored
