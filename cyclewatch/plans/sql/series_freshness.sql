WITH steps AS (
    SELECT series_id, observation_date, observation_date
        - lag(observation_date) OVER (PARTITION BY series_id ORDER BY observation_date) AS days
    FROM ${valued_observations}
)
SELECT series_id, frequency, max(observation_date) AS latest_date,
    (newest - latest_date)::INT AS days_behind, median(days) AS usual_gap_days,
    days_behind / usual_gap_days AS periods_behind
FROM series_metadata LEFT JOIN steps USING (series_id), (SELECT max(observation_date) AS newest FROM steps)
GROUP BY series_id, frequency, newest
