WITH landed AS (SELECT fetch_id, count(DISTINCT seq) AS n FROM raw_observations GROUP BY fetch_id)
SELECT DISTINCT fetch_id, series_id, announced_rows, coalesce(n, 0) AS landed_rows, CASE
    WHEN series_id IS NULL THEN 'unlogged'
    WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
    WHEN landed_rows < announced_rows THEN 'incomplete'
    ELSE 'complete' END AS state
FROM fetch_log FULL JOIN landed USING (fetch_id)
