-- The metrics of every reading, and whether its series has a change too large to store.
WITH sums AS (
    SELECT *, count(*) OVER series AS n, sum(ticks) OVER series AS total,
        n * sum(ticks * ticks) OVER series - total * total AS spread,
        sum(ticks) OVER short AS sum_3, count(*) OVER short AS n_3,
        sum(ticks) OVER long AS sum_12, count(*) OVER long AS n_12,
        2 * rank() OVER (PARTITION BY series_id ORDER BY value)
            + count(*) OVER (PARTITION BY series_id, value) - 1 AS doubled_rank,
        bool_or(overflows) OVER series AS unstorable
    FROM ${row_changes}
    WINDOW series AS (PARTITION BY series_id),
        short AS (PARTITION BY series_id ORDER BY observation_date ROWS 2 PRECEDING),
        long AS (PARTITION BY series_id ORDER BY observation_date ROWS 11 PRECEDING)
)
SELECT series_id, observation_date, value,
    (mom * 0.0001)::DECIMAL(24, 4) AS mom_change,
    (yoy * 0.0001)::DECIMAL(24, 4) AS yoy_change,
    ((2 * sum_3 + sign(sum_3) * n_3) // (2 * n_3) * 0.0001)::DECIMAL(15, 4) AS rolling_avg_3m,
    ((2 * sum_12 + sign(sum_12) * n_12) // (2 * n_12) * 0.0001)::DECIMAL(15, 4) AS rolling_avg_12m,
    (CASE WHEN spread > 0 THEN round((n * ticks - total) / sqrt(spread::DOUBLE * n / (n - 1)), 4)
        ELSE 0 END)::DECIMAL(10, 4) AS z_score,
    ((10000 * doubled_rank + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS percentile_rank,
    unstorable
FROM sums
