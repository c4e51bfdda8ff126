SELECT * FROM (WITH vintage AS (SELECT DATE '2025-10-01') FROM ${snapshot_at_vintage})
UNION ALL
SELECT * FROM (WITH vintage AS (SELECT DATE '2025-11-01') FROM ${snapshot_at_vintage})
UNION ALL
SELECT * FROM (WITH vintage AS (SELECT DATE '2025-12-01') FROM ${snapshot_at_vintage})
