SELECT *, row_number() OVER (ORDER BY category NULLS LAST, title, series_id) AS position
FROM ${current_snapshot}
