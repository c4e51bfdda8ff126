WITH means AS (FROM ${monthly_means}),
grid AS (
    SELECT series_id,
        unnest(generate_series(min(month_date), max(month_date), INTERVAL 1 MONTH))::DATE AS month_date
    FROM means GROUP BY series_id
)
SELECT grid.*, arg_max(value, means.month_date) AS value, max(means.month_date) AS source_month
FROM grid LEFT JOIN means ON grid.series_id = means.series_id
    AND date_diff('month', means.month_date, grid.month_date) BETWEEN 0 AND 3
GROUP BY ALL
