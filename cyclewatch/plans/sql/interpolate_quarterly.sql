WITH readings AS (
    FROM ${valued_observations} JOIN series_metadata USING (series_id) WHERE frequency IN ('Q', 'A')
), grid AS (
    SELECT series_id, unnest(generate_series(
        date_trunc('month', min(observation_date)), max(observation_date), INTERVAL 1 MONTH
    ))::DATE AS month_date
    FROM readings GROUP BY series_id
), lines AS (
    SELECT grid.*, month_date > a.observation_date AS interpolated,
        greatest(b.observation_date - a.observation_date, 1) AS days,
        a.ticks * days + (b.ticks - a.ticks) * (month_date - a.observation_date) AS scaled
    FROM grid
    ASOF JOIN readings a ON a.series_id = grid.series_id AND month_date >= a.observation_date
    ASOF JOIN readings b ON b.series_id = grid.series_id AND month_date <= b.observation_date
)
SELECT series_id, month_date,
    ((2 * scaled + sign(scaled) * days) // (2 * days) * 0.0001)::DECIMAL(15, 4) AS value, interpolated
FROM lines
