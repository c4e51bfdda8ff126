SELECT seq, series_id, date_text, value_text, observation_date, value FROM ${parsed_feed}
