WITH drifts AS (
    SELECT series_id, observation_date, nullif(
        last(value ORDER BY fetched_at, seq) - first(value ORDER BY fetched_at, seq), 0) AS drift
    FROM ${usable_rows} GROUP BY ALL
), sums AS (
    SELECT series_id, count(*) AS n_dates, count(drift) AS n,
        (sum(drift) * 10000)::HUGEINT AS total, (sum(abs(drift)) * 10000)::HUGEINT AS size,
        first(observation_date ORDER BY abs(drift) DESC, observation_date) FILTER (drift IS NOT NULL)
            AS largest_revision_date
    FROM drifts GROUP BY series_id
)
SELECT series_id, n_dates, n AS n_revised,
    ((2 * total + sign(total) * n) // (2 * n) * 0.0001)::DECIMAL(16, 4) AS mean_revision,
    ((2 * size + n) // (2 * n) * 0.0001)::DECIMAL(16, 4) AS mean_abs_revision, largest_revision_date
FROM sums
