SELECT seq, series_id, observation_date, value FROM ${parsed_feed} WHERE value IS NOT NULL
