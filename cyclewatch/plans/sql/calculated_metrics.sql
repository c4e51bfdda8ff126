SELECT * EXCLUDE (unstorable)
    REPLACE (mom_change::DECIMAL(10, 4) AS mom_change, yoy_change::DECIMAL(10, 4) AS yoy_change)
FROM ${unlimited_metrics}
WHERE NOT unstorable
