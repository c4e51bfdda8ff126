SELECT DISTINCT series_id, observation_date, value, fetched_at, seq
FROM ${parsed_feed}
WHERE series_id IS NOT NULL AND observation_date >= DATE '2000-01-01' AND value IS NOT NULL
