WITH readings AS (
    SELECT *, value = max(value) OVER (PARTITION BY series_id ORDER BY observation_date) AS is_peak
    FROM ${valued_observations} JOIN series_catalog USING (series_id)
    WHERE indicator IN ('GDP', 'INDPRO', 'PAYEMS')
), peaks AS (
    SELECT series_id, observation_date AS peak_date, value AS peak_value, ticks AS peak,
        lead(observation_date) OVER (PARTITION BY series_id ORDER BY observation_date) AS recovery_date
    FROM readings WHERE is_peak
)
SELECT economy_id, peaks.series_id, peak_date, peak_value,
    first(observation_date ORDER BY value, observation_date) AS trough_date, min(value) AS trough_value,
    count(*) AS n_rows, recovery_date,
    (CASE WHEN peak > 0 THEN (2000000 * (peak - min(ticks)) + peak) // (2 * peak) * 0.0001 END)
        ::DECIMAL(24, 4) AS depth_pct
FROM readings ASOF JOIN peaks ON readings.series_id = peaks.series_id AND observation_date >= peak_date
WHERE NOT is_peak
GROUP BY economy_id, peaks.series_id, peak_date, peak_value, peak, recovery_date
