WITH sound AS (
    SELECT fetch_id FROM ${parsed_feed} GROUP BY fetch_id
    HAVING count(observation_date) = count(*)
        AND count(value) FILTER (observation_date >= DATE '2000-01-01') > 0
)
SELECT fetched_at::DATE AS run_date, count(DISTINCT fetch_id) AS fetch_count,
    count(DISTINCT series_id) AS series_count,
    count(DISTINCT series_id) FILTER (http_status = 200 AND sound.fetch_id IS NOT NULL) AS success_count,
    series_count - success_count AS fail_count,
    (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) // 1000000 AS duration_seconds
FROM fetch_log LEFT JOIN sound USING (fetch_id)
GROUP BY run_date
