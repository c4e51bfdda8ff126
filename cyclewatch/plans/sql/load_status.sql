WITH findings AS (
    SELECT series_id, bool_or(observation_date IS NULL) AS bad_date,
        bool_or(NOT missing) FILTER (observation_date >= DATE '2000-01-01') AS has_number,
        bool_or(oversized) FILTER (observation_date >= DATE '2000-01-01') AS has_oversized
    FROM ${parsed_feed} GROUP BY series_id
), merged AS (FROM ${upsert_observations}),
outcomes AS (
    WITH observations AS (FROM merged)
    SELECT series_id, bool_or(overflows) AS overflows, count(*) FILTER (action <> 'kept') AS n_rows
    FROM ${row_changes} GROUP BY series_id
), checked AS (
    SELECT series_id, n_rows, CASE
        WHEN bad_date THEN 'bad_date'
        WHEN has_number IS NOT TRUE THEN 'no_data'
        WHEN title IS NULL OR too_long THEN 'bad_metadata'
        WHEN has_oversized THEN 'oversized_value'
        WHEN overflows THEN 'metric_overflow' END AS reason
    FROM ${checked_metadata} LEFT JOIN findings USING (series_id) LEFT JOIN outcomes USING (series_id)
)
SELECT series_id, if(reason IS NULL, 'loaded', 'failed') AS status, reason,
    if(reason IS NULL, n_rows, 0) AS rows_loaded
FROM checked
