WITH measures AS (FROM ${dashboard_monthly}), pairs AS (FROM ${related_pairs})
SELECT economy_id, now.observation_date, relationship, count(past.x + past.y) AS n_months,
    CASE WHEN n_months >= 12 THEN nullif(corr(past.x, past.y), 'nan') END AS correlation
FROM pairs now JOIN pairs past USING (economy_id, relationship)
WHERE date_diff('month', past.observation_date, now.observation_date) BETWEEN 0 AND 35
GROUP BY economy_id, now.observation_date, relationship
