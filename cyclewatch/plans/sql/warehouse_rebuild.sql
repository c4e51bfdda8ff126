WITH objects AS (
    SELECT 'series_metadata' AS object_name, 'table' AS object_kind, count(*) AS row_count,
        count(COLUMNS(*))
    FROM series_metadata
    UNION ALL BY NAME
    SELECT 'observations' AS object_name, 'table' AS object_kind, count(*) AS row_count,
        count(COLUMNS(*))
    FROM observations
    UNION ALL BY NAME
    SELECT 'calculated_metrics' AS object_name, 'table' AS object_kind, count(*) AS row_count,
        count(COLUMNS(*))
    FROM ${storage_projection}
    UNION ALL BY NAME
    SELECT 'dashboard_wide' AS object_name, 'view' AS object_kind, count(*) AS row_count,
        count(COLUMNS(*))
    FROM ${dashboard_wide}
    UNION ALL BY NAME
    SELECT 'current_snapshot' AS object_name, 'view' AS object_kind, count(*) AS row_count,
        count(COLUMNS(*))
    FROM ${current_snapshot}
)
SELECT object_name, column_name, object_kind, row_count, row_count - filled AS null_count
FROM (
    UNPIVOT objects ON COLUMNS(* EXCLUDE (object_name, object_kind, row_count))
    INTO NAME column_name VALUE filled
)
