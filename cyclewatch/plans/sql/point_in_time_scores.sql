WITH sums AS (
    SELECT series_id, now.observation_date, now.value, now.ticks, count(*) AS n,
        sum(past.ticks) AS total, sum(past.ticks * past.ticks) AS squares,
        sum(sign(now.ticks - past.ticks) + 1) + 1 AS doubled_rank
    FROM ${valued_observations} now JOIN ${valued_observations} past USING (series_id)
    WHERE past.observation_date <= now.observation_date
    GROUP BY ALL
)
SELECT series_id, observation_date, value, n AS n_history,
    coalesce(round(
        (n * ticks - total) / sqrt(nullif(n * squares - total * total, 0)::DOUBLE * n / (n - 1)), 4
    ), 0)::DECIMAL(10, 4) AS z_score,
    ((10000 * doubled_rank + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS percentile_rank
FROM sums
