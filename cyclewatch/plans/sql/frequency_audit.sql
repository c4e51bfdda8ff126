WITH spacings (code, shortest, longest) AS (
    VALUES ('D', 1, 3), ('W', 7, 7), ('BW', 14, 14), ('M', 28, 31), ('Q', 89, 92), ('SA', 181, 184), ('A', 365, 366)
)
SELECT series_id, frequency AS declared, seen.code AS observed, usual_gap_days
FROM ${series_freshness}
LEFT JOIN spacings claimed ON frequency = claimed.code
LEFT JOIN spacings seen ON usual_gap_days BETWEEN seen.shortest AND seen.longest
WHERE claimed.code IS NULL OR usual_gap_days NOT BETWEEN claimed.shortest AND claimed.longest
