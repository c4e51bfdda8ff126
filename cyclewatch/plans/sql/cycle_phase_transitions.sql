WITH phases AS (FROM ${cycle_phase_history})
SELECT date_diff('month', earlier.observation_date, later.observation_date)::INT AS horizon_months,
    earlier.phase AS from_phase, later.phase AS to_phase, count(*) AS n_pairs,
    n_pairs / sum(n_pairs) OVER (PARTITION BY horizon_months, from_phase) AS share
FROM phases earlier JOIN phases later USING (economy_id)
WHERE horizon_months IN (1, 12)
GROUP BY horizon_months, from_phase, to_phase
