WITH records AS (
    SELECT DISTINCT series_id, fetched_at, fetch_id, coalesce(frequency_short, 'M') AS frequency,
        coalesce(units, '') AS units, coalesce(seasonal_adjustment_short, '') AS seasonal_adjustment
    FROM series_info
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY fetched_at, fetch_id) AS turn,
        turn - row_number() OVER (
            PARTITION BY series_id, frequency, units, seasonal_adjustment ORDER BY fetched_at, fetch_id
        ) AS run
    FROM records
)
SELECT series_id, (row_number() OVER history)::INT AS version, frequency, units, seasonal_adjustment,
    min(fetched_at) AS valid_from, lead(valid_from) OVER history AS valid_to, count(*) AS n_fetches
FROM runs GROUP BY series_id, frequency, units, seasonal_adjustment, run
WINDOW history AS (PARTITION BY series_id ORDER BY min(turn))
