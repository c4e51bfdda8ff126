WITH running AS (
    SELECT *, sum(ticks) OVER history AS total, count(*) OVER history AS n
    FROM ${valued_observations}
    WINDOW history AS (PARTITION BY series_id ORDER BY observation_date)
), looks AS (
    SELECT *, (observation_date - to_months(k))::DATE AS back FROM running, unnest([1, 3, 12]) months (k)
), found AS (
    SELECT now.series_id, now.observation_date, now.value, k,
        CASE WHEN back - past.observation_date <= 6 THEN nullif(past.ticks, 0) END AS base,
        (2000000 * (now.ticks - base) + sign(now.ticks - base) * abs(base)) // (2 * base) AS change,
        now.total - coalesce(past.total, 0) AS span_total, now.n - coalesce(past.n, 0) AS span_rows,
        (2 * span_total + sign(span_total) * span_rows) // (2 * span_rows) AS mean
    FROM looks now ASOF LEFT JOIN running past
        ON now.series_id = past.series_id AND back >= past.observation_date
)
SELECT series_id, observation_date, value,
    (max(change) FILTER (k = 1) * 0.0001)::DECIMAL(24, 4) AS mom_change,
    (max(change) FILTER (k = 12) * 0.0001)::DECIMAL(24, 4) AS yoy_change,
    (max(mean) FILTER (k = 3) * 0.0001)::DECIMAL(15, 4) AS avg_3_months,
    (max(mean) FILTER (k = 12) * 0.0001)::DECIMAL(15, 4) AS avg_12_months
FROM found GROUP BY ALL
