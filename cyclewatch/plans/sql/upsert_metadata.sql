WITH accepted AS (
    SELECT * EXCLUDE (too_long) FROM ${checked_metadata} WHERE title IS NOT NULL AND NOT too_long
)
SELECT *, TIMESTAMP '2026-01-01' AS last_updated,
    if(series_id IN (SELECT series_id FROM series_metadata), 'updated', 'inserted') AS action
FROM accepted
UNION ALL
SELECT *, 'kept' FROM series_metadata ANTI JOIN accepted USING (series_id)
