SELECT series_id, observation_date, value, percentile_rank FROM ${unlimited_metrics}
