WITH sums AS (
    SELECT series_id, min(observation_date) AS first_date, max(observation_date) AS latest_date,
        min(value) AS min_value, max(value) AS max_value,
        count(*) AS n, sum(ticks) AS total, sum(ticks * ticks) AS squares
    FROM ${valued_observations} GROUP BY series_id
), counts AS (
    SELECT series_id, count(value) AS n_values, count(*) - count(value) AS n_missing
    FROM observations GROUP BY series_id
)
SELECT * EXCLUDE (n, total, squares),
    ((20000 * total + sign(total) * n) // (2 * n) * 0.00000001)::DECIMAL(19, 8) AS mean_value,
    sqrt((n * squares - total * total) / n / nullif(n - 1, 0)) / 10000 AS std_value
FROM counts LEFT JOIN sums USING (series_id)
