SELECT economy_id, month_date, max(value) AS spread
FROM ${monthly_means} JOIN series_catalog USING (series_id)
WHERE indicator = 'T10Y2Y' GROUP BY ALL
