WITH observations AS (FROM ${latest_readings})
SELECT series_id, month_date, n_rows AS n_dates, value AS mean_value FROM ${monthly_means}
