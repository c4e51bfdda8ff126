SELECT *
FROM ${usable_rows}
QUALIFY row_number() OVER (PARTITION BY series_id, observation_date ORDER BY fetched_at DESC, seq DESC) = 1
