SELECT series_id, observation_date, value, mom_change FROM ${unlimited_metrics}
