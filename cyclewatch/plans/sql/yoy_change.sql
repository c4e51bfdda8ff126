SELECT series_id, observation_date, value, yoy_change FROM ${unlimited_metrics}
