SELECT economy_id, observation_date, derived.* EXCLUDE (observation_date), indicator
FROM ${calculated_metrics} derived JOIN series_catalog USING (series_id)
JOIN ${latest_date} USING (economy_id)
WHERE observation_date = anchor_date
