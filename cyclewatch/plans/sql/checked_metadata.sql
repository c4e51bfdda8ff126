SELECT *, coalesce(
    length(series_id) > 50 OR length(title) > 255 OR length(frequency) > 20 OR length(units) > 100
    OR length(seasonal_adjustment) > 50 OR length(category) > 100, false) AS too_long
FROM ${build_metadata}
