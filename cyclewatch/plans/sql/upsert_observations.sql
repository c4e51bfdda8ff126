SELECT series_id, observation_date, coalesce(fed.value, held.value) AS value,
    CASE WHEN held.series_id IS NULL THEN TIMESTAMP '2026-01-01' ELSE created_at END AS created_at,
    CASE WHEN fed.series_id IS NULL THEN 'kept'
        WHEN held.series_id IS NULL THEN 'inserted'
        WHEN fed.value = held.value THEN 'unchanged'
        ELSE 'revised' END AS action
FROM observations held FULL JOIN ${ingest_observations} fed USING (series_id, observation_date)
