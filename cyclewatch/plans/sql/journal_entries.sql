-- What one load enters in the journal.
WITH statuses AS (FROM ${load_status}), actions AS (
    SELECT series_id, 'loaded' AS status, count(*) FILTER (action = 'inserted') AS inserted,
        count(*) FILTER (action = 'revised') AS revised, count(*) FILTER (action = 'unchanged') AS unchanged
    FROM ${upsert_observations} GROUP BY series_id
), flaws AS (
    SELECT series_id, if(observation_date IS NULL, 'bad_date', 'oversized_value') AS reason,
        seq AS bad_seq, if(observation_date IS NULL, date_text, value_text) AS bad_text
    FROM ${parsed_feed}
    WHERE observation_date IS NULL OR (oversized AND year(observation_date) >= 2000)
    QUALIFY row_number() OVER (PARTITION BY series_id, reason ORDER BY seq) = 1
)
SELECT TIMESTAMP '2026-01-01' AS run_time, series_id, title, status, reason, coalesce(inserted, 0) AS n_inserted,
    coalesce(revised, 0) AS n_revised, coalesce(unchanged, 0) AS n_unchanged, bad_seq, bad_text
FROM statuses JOIN series_catalog USING (series_id)
LEFT JOIN actions USING (series_id, status)
LEFT JOIN flaws USING (series_id, reason)
