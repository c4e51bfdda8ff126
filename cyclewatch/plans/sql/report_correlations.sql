WITH measures AS (
    FROM (SELECT DISTINCT economy_id FROM series_catalog) LEFT JOIN ${coverage_filter} USING (economy_id)
), fitted AS (
    SELECT economy_id, relationship, nullif(corr(x, y), 'nan')::DECIMAL(13, 12) AS r
    FROM ${related_pairs} GROUP BY ALL
)
SELECT economy_id, relationship, round(r, 3)::DECIMAL(4, 3) AS correlation, CASE
    WHEN relationship <> 'Unemployment vs Sentiment' THEN if(r > 0.5, 'Strong Positive', 'Moderate')
    WHEN r < -0.5 THEN 'Strong Negative'
    WHEN r < -0.2 THEN 'Moderate Negative'
    WHEN r < 0.2 THEN 'Weak'
    ELSE 'Positive' END AS strength
FROM fitted
