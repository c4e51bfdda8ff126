-- The observations table after a load.
WITH accepted AS (FROM ${load_status} WHERE status = 'loaded')
SELECT * EXCLUDE (action) FROM (WITH series_catalog AS (FROM accepted) FROM ${upsert_observations})
