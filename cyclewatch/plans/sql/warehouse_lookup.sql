WITH lookups AS (
    SELECT metrics.*, unnest([
        CASE WHEN indicator = 'T10Y2Y' THEN 'yield_curve' END,
        CASE WHEN indicator IN ('CPIAUCSL', 'PCEPI', 'FEDFUNDS') AND year(observation_date) >= 2020 THEN 'inflation' END,
        CASE WHEN observation_date = DATE '2025-01-01' THEN 'one_day' END
    ]) AS lookup
    FROM ${calculated_metrics} metrics LEFT JOIN series_catalog USING (series_id)
)
SELECT lookup, series_id, observation_date, title, units, lookups.* EXCLUDE (lookup, series_id, observation_date)
FROM lookups LEFT JOIN series_metadata USING (series_id)
WHERE lookup IS NOT NULL
