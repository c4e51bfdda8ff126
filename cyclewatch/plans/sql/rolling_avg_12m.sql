SELECT series_id, observation_date, value, rolling_avg_12m FROM ${unlimited_metrics}
