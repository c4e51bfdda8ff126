WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY economy_id ORDER BY observation_date)
        - row_number() OVER (PARTITION BY economy_id, phase ORDER BY observation_date) AS run
    FROM ${cycle_phase_history}
)
SELECT economy_id, min(observation_date) AS start_month, max(observation_date) AS end_month, phase,
    count(*) AS n_months, lead(phase) OVER (PARTITION BY economy_id ORDER BY start_month) AS next_phase
FROM runs GROUP BY economy_id, phase, run
