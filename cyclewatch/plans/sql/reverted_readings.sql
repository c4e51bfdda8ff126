SELECT series_id, observation_date, value,
    lag(value) OVER (PARTITION BY series_id, observation_date ORDER BY version) AS displaced_value,
    valid_from AS reverted_at
FROM ${revision_history}
QUALIFY valid_to IS NULL AND count(*) OVER (PARTITION BY series_id, observation_date, value) > 1
