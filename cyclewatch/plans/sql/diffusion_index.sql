WITH means AS (FROM ${resample_monthly})
SELECT economy_id, now.month_date,
    count(*) FILTER (now.value > past.value) AS n_rising,
    count(*) FILTER (now.value = past.value) AS n_flat,
    count(*) FILTER (now.value < past.value) AS n_falling,
    100 * (n_rising + n_flat / 2) / count(*) AS diffusion
FROM means now JOIN series_catalog USING (series_id)
JOIN means past ON past.series_id = now.series_id AND past.month_date = now.month_date - INTERVAL 1 MONTH
GROUP BY economy_id, now.month_date
