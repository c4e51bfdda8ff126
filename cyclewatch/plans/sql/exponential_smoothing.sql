WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY observation_date) AS turn
    FROM ${valued_observations}
), smoothed AS (
    SELECT series_id, observation_date, value, value::DOUBLE AS smooth_3, value::DOUBLE AS smooth_12, turn
    FROM numbered WHERE turn = 1
    UNION ALL
    SELECT now.series_id, now.observation_date, now.value,
        2 / 4 * now.value + 2 / 4 * smooth_3, 2 / 13 * now.value + 11 / 13 * smooth_12, now.turn
    FROM smoothed past JOIN numbered now ON now.series_id = past.series_id AND now.turn = past.turn + 1
)
SELECT * EXCLUDE (turn) FROM smoothed
