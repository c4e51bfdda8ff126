SELECT *
FROM ${calculated_metrics}
QUALIFY observation_date = max(observation_date) OVER (PARTITION BY series_id)
