-- The snapshot from what was fetched before the one day in `vintage`.
WITH known AS (FROM raw_observations WHERE fetched_at < (FROM vintage))
SELECT (FROM vintage) AS vintage_date, series_id, as_of_date, current_value, mom_change, yoy_change,
    z_score, status
FROM (WITH raw_observations AS (FROM known) FROM ${stream_snapshot_refresh})
