SELECT bloc_id, observation_date, measure, count(*) AS n_economies,
    min(value) AS min_value, max(value) AS max_value,
    sum(value::DOUBLE * population) FILTER (population > 0)
        / sum(population) FILTER (population > 0) AS weighted_mean
FROM ${headline_numbers} JOIN economies USING (economy_id)
WHERE bloc_id IS NOT NULL GROUP BY ALL
