WITH sheets AS (
    SELECT 'Dashboard Data' AS sheet, economy_id || '|' || observation_date AS row_key,
        coalesce(COLUMNS(*)::VARCHAR, '')
    FROM ${dashboard_monthly}
    UNION ALL BY NAME
    SELECT 'Current Snapshot' AS sheet, series_id AS row_key, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM ${current_snapshot}
)
SELECT * FROM (UNPIVOT sheets ON COLUMNS(* EXCLUDE (sheet, row_key)) INTO NAME column_name VALUE cell)
