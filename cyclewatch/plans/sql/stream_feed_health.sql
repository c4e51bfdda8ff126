SELECT date_trunc('hour', fetched_at) AS hour_start, count(DISTINCT seq) AS n_rows,
    count(*) - n_rows AS n_repeats,
    count(DISTINCT seq) FILTER (series_id IS NULL) AS n_no_series,
    count(DISTINCT seq) FILTER (observation_date IS NULL) AS n_bad_date,
    count(DISTINCT seq) FILTER (missing) AS n_missing,
    count(DISTINCT seq) FILTER (oversized) AS n_oversized
FROM ${parsed_feed} GROUP BY hour_start
