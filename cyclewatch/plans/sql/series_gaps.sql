WITH steps AS (
    SELECT series_id, frequency, observation_date AS first_after,
        lag(observation_date) OVER (PARTITION BY series_id ORDER BY observation_date) AS last_before,
        MAP {'D': 'day', 'W': 'week', 'M': 'month', 'Q': 'quarter', 'A': 'year'}[frequency] AS unit
    FROM ${valued_observations} JOIN series_metadata USING (series_id)
), days AS (
    SELECT *, unnest(range(last_before + 1, first_after, INTERVAL 1 DAY)) AS day FROM steps
)
SELECT series_id, last_before, first_after, frequency,
    count(DISTINCT date_trunc(unit, day)) AS missing_periods
FROM days
WHERE date_trunc(unit, day) NOT IN (date_trunc(unit, last_before), date_trunc(unit, first_after))
    AND (frequency <> 'D' OR isodow(day) <= 5)
GROUP BY ALL
