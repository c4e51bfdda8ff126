WITH scored AS (FROM ${latest_per_series})
SELECT series_id, title, units, category, value AS current_value, mom_change, yoy_change, z_score,
    observation_date AS as_of_date, status
FROM ${status_labels} JOIN series_metadata USING (series_id)
