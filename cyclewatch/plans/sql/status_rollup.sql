WITH sums AS (
    SELECT ['category_status', 'category', 'status', 'all'][grouping(category, status) + 1] AS level,
        category, status, count(*) AS n_series, (sum(z_score) * 10000)::HUGEINT AS total,
        max(as_of_date) AS latest_date
    FROM ${current_snapshot} GROUP BY CUBE (category, status) HAVING n_series > 0
)
SELECT level, category, status, n_series,
    ((2 * total + sign(total) * n_series) // (2 * n_series) * 0.0001)::DECIMAL(10, 4) AS mean_z_score,
    latest_date
FROM sums
