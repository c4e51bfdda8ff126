-- Monthly means of every measure, with growth both as reported and carried forward.
WITH metrics AS (
    SELECT series_id, month_date AS observation_date, value, yoy_change, NULL AS mom_change
    FROM ${resample_monthly}
)
SELECT * EXCLUDE (pce_yoy, payroll_mom, reporting)
    REPLACE (last_value(gdp_growth_yoy IGNORE NULLS) OVER recent AS gdp_growth_yoy),
    gdp_growth_yoy AS reported
FROM ${aligned_measures}
WINDOW recent AS (PARTITION BY economy_id ORDER BY observation_date ROWS 3 PRECEDING)
