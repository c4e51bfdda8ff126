SELECT series_id, observation_date, value, z_score FROM ${unlimited_metrics}
