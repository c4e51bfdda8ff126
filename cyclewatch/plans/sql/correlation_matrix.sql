WITH means AS (FROM ${resample_monthly} JOIN series_catalog USING (series_id))
SELECT economy_id, a.series_id AS series_a, b.series_id AS series_b, count(*) AS n_months,
    nullif(corr(a.value, b.value), 'nan') AS correlation
FROM means a JOIN means b USING (economy_id, month_date)
WHERE a.series_id < b.series_id
GROUP BY ALL
