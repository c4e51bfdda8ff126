SELECT series_id, observation_date, value,
    lag(value) OVER history AS prev_month, lag(value, 12) OVER history AS prev_year
FROM ${valued_observations}
WINDOW history AS (PARTITION BY series_id ORDER BY observation_date)
