SELECT series_id, observation_date, value, rolling_avg_3m FROM ${unlimited_metrics}
