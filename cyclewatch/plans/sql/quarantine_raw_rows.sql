SELECT DISTINCT seq, fetch_id, series_id, date_text, value_text, CASE
    WHEN economy_id IS NULL THEN 'untracked_series'
    WHEN observation_date IS NULL THEN 'bad_date'
    WHEN observation_date < DATE '2000-01-01' THEN 'before_start'
    WHEN missing THEN 'missing_value'
    WHEN oversized THEN 'oversized_value' END AS reason
FROM ${parsed_feed} LEFT JOIN series_catalog USING (series_id)
WHERE reason IS NOT NULL
