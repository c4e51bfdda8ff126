WITH loaded AS (FROM ${loaded_observations}),
metrics AS (WITH observations AS (FROM loaded) FROM ${storage_projection})
SELECT metrics.*, last_updated
FROM metrics LEFT JOIN ${loaded_metadata} USING (series_id)
