WITH newest AS (
    SELECT * FROM series_info
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT series_id, title, coalesce(frequency_short, 'M') AS frequency, coalesce(units, '') AS units,
    coalesce(seasonal_adjustment_short, '') AS seasonal_adjustment, category
FROM series_catalog LEFT JOIN newest USING (series_id)
