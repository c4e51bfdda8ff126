SELECT *
FROM ${calculated_metrics} SEMI JOIN series_catalog USING (series_id)
WHERE year(observation_date) >= 2010
