WITH runs AS (
    SELECT *, max(observation_date) OVER (PARTITION BY series_id) AS last_date,
        row_number() OVER (PARTITION BY series_id ORDER BY observation_date)
            - row_number() OVER (PARTITION BY series_id, value < 0 ORDER BY observation_date) AS run
    FROM ${valued_observations} JOIN series_catalog USING (series_id)
    WHERE indicator = 'T10Y2Y'
)
SELECT economy_id, series_id, min(observation_date) AS start_date, max(observation_date) AS end_date,
    count(*) AS n_rows, min(value) AS min_spread,
    first(observation_date ORDER BY value, observation_date) AS deepest_date,
    end_date = max(last_date) AS ongoing
FROM runs WHERE value < 0 GROUP BY economy_id, series_id, run
