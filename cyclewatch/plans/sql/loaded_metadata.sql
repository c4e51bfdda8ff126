-- The metadata table after a load.
WITH accepted AS (
    FROM series_catalog SEMI JOIN (FROM ${load_status} WHERE status = 'loaded') USING (series_id)
)
SELECT * EXCLUDE (action) FROM (WITH series_catalog AS (FROM accepted) FROM ${upsert_metadata})
