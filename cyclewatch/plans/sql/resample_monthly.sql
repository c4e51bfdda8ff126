WITH recent AS (FROM ${calculated_metrics} WHERE year(observation_date) >= 2015),
levels AS (WITH observations AS (FROM recent) FROM ${monthly_means}),
changes AS (
    WITH observations AS (SELECT series_id, observation_date, yoy_change AS value FROM recent)
    FROM ${monthly_means}
)
SELECT levels.*, changes.value AS yoy_change
FROM levels LEFT JOIN changes USING (series_id, month_date)
