SELECT derived.*, created_at
FROM ${calculated_metrics} derived JOIN observations USING (series_id, observation_date)
