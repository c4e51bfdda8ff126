WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY fetched_at, fetch_id) AS turn
    FROM ${stream_fetch_reconciliation}
    JOIN (SELECT DISTINCT fetch_id, fetched_at FROM fetch_log) USING (fetch_id)
)
SELECT series_id, coalesce(arg_max(state, turn), 'never_fetched') AS reason,
    arg_max(fetch_id, turn) AS last_fetch_id,
    max(fetched_at) FILTER (state = 'complete') AS last_complete_at,
    count(turn) - coalesce(max(turn) FILTER (state = 'complete'), 0) AS attempts
FROM series_catalog LEFT JOIN calls USING (series_id)
GROUP BY series_id
HAVING reason <> 'complete'
