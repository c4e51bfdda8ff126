WITH final_blanks AS (
    FROM ${parsed_feed}
    QUALIFY bool_and(missing)
        OVER (PARTITION BY series_id, observation_date ORDER BY fetched_at DESC, seq DESC)
)
SELECT series_id, observation_date, held.value AS stored_value, min(fetched_at) AS missing_since,
    count(DISTINCT seq) AS n_missing
FROM ${valued_observations} held JOIN final_blanks USING (series_id, observation_date)
GROUP BY ALL
