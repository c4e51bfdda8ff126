WITH merged AS (FROM ${upsert_observations})
SELECT * FROM (WITH observations AS (FROM merged) FROM ${current_snapshot})
