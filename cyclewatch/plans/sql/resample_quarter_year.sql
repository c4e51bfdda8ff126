SELECT series_id, grain, date_trunc(grain, observation_date)::DATE AS period_start,
    count(*) AS n_values, sum(value)::DECIMAL(25, 4) AS total,
    ((20000 * sum(ticks) + sign(sum(ticks)) * count(*)) // (2 * count(*)) * 0.00000001)::DECIMAL(19, 8)
        AS mean_value,
    arg_min(value, observation_date) AS open_value, arg_max(value, observation_date) AS close_value,
    min(value) AS min_value, max(value) AS max_value
FROM ${valued_observations}, unnest(['quarter', 'year']) grains (grain)
GROUP BY ALL
