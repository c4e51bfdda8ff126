WITH fed AS (FROM ${ingest_observations}),
nothing_stored AS (SELECT *, fetched_at AS created_at FROM fed WHERE false),
decisions AS (WITH observations AS (FROM nothing_stored) FROM ${load_status}),
loaded AS (FROM fed SEMI JOIN (FROM decisions WHERE status = 'loaded') USING (series_id)),
snapshot AS (
    WITH observations AS (FROM loaded), series_metadata AS (FROM ${build_metadata})
    FROM ${current_snapshot}
), depths AS (
    SELECT series_id, count(*) AS n_observations, min(observation_date) AS first_date
    FROM loaded GROUP BY series_id
)
SELECT * FROM snapshot JOIN depths USING (series_id)
