WITH sums AS (
    SELECT series_id, date_trunc('month', observation_date)::DATE AS month_date, count(*) AS n_rows,
        sum(ticks) AS total
    FROM ${valued_observations} GROUP BY ALL
)
SELECT series_id, month_date, n_rows,
    ((20000 * total + sign(total) * n_rows) // (2 * n_rows) * 0.00000001)::DECIMAL(19, 8) AS value
FROM sums
