WITH starts AS (
    FROM ${usable_rows}
    QUALIFY value IS DISTINCT FROM
        lag(value) OVER (PARTITION BY series_id, observation_date ORDER BY fetched_at, seq)
)
SELECT series_id, observation_date, (row_number() OVER history)::INT AS version, value,
    fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY series_id, observation_date ORDER BY fetched_at, seq)
