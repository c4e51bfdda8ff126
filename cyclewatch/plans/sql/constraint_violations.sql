WITH described AS (FROM ${checked_metadata}),
feed AS (FROM ${parsed_feed}),
offences (table_name, rule, series_id) AS (
    SELECT 'series_metadata', 'null_required', series_id FROM described WHERE title IS NULL
    UNION ALL
    SELECT 'series_metadata', 'too_long', series_id FROM described WHERE too_long
    UNION ALL
    SELECT 'observations', 'null_required', series_id FROM feed
    WHERE series_id IS NULL OR observation_date IS NULL
    UNION ALL
    SELECT 'observations', 'unknown_series', series_id
    FROM feed ANTI JOIN series_catalog USING (series_id) ANTI JOIN series_metadata USING (series_id)
    WHERE series_id IS NOT NULL
    UNION ALL
    SELECT 'observations', 'out_of_range', series_id FROM feed WHERE oversized
    UNION ALL
    SELECT 'observations', 'duplicate_key', series_id FROM feed
    WHERE series_id IS NOT NULL AND observation_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, observation_date) > 1
    UNION ALL
    SELECT 'calculated_metrics', 'out_of_range', series_id FROM ${row_changes} WHERE overflows
)
SELECT *, count(*) AS violations FROM offences GROUP BY ALL
