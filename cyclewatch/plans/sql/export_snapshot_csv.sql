SELECT * REPLACE (
    nullif(series_id, '') AS series_id, nullif(title, '') AS title,
    nullif(units, '') AS units, nullif(category, '') AS category)
FROM ${current_snapshot}
