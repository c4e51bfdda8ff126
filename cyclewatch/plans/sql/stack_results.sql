WITH measures AS (FROM ${coverage_filter})
SELECT economy_id, relationship, nullif(corr(x, y), 'nan') AS correlation
FROM ${related_pairs} GROUP BY ALL
