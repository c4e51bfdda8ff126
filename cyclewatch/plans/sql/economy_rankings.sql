SELECT *, count(*) OVER peers AS n_economies, rank() OVER (peers ORDER BY value DESC) AS rank_from_top,
    ((10000 * (rank() OVER (peers ORDER BY value) + n_economies + 1 - rank_from_top) + n_economies)
        // (2 * n_economies) * 0.01)::DECIMAL(5, 2) AS percentile_rank
FROM ${headline_numbers}
WINDOW peers AS (PARTITION BY observation_date, measure)
