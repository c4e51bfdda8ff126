WITH observations AS (FROM ${ingest_observations}),
newest AS (
    SELECT economy_id, series_id, max(observation_date) AS as_of_date,
        arg_max(value, observation_date) AS spread
    FROM observations JOIN series_catalog USING (series_id) WHERE indicator = 'T10Y2Y' GROUP BY ALL
)
SELECT newest.*, signal, start_date AS inverted_since, coalesce(n_rows, 0) AS inverted_rows
FROM newest LEFT JOIN (FROM ${inversion_episodes} WHERE ongoing) USING (series_id)
JOIN ${curve_signals} ON spread >= low AND spread < high
