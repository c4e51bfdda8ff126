SELECT series_id, observation_date, coalesce(fed.value, held.value) AS value, fetched_at, seq
FROM observations held FULL JOIN ${ingest_observations} fed USING (series_id, observation_date)
