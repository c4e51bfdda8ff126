SELECT series_id, observation_date, value, title, units, category
FROM ${valued_observations} JOIN series_metadata USING (series_id)
