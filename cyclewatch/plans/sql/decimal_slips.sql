WITH neighbours AS (
    SELECT *, value::DOUBLE AS number, lag(value::DOUBLE) OVER history AS previous,
        [coalesce(lag(value) OVER history, lead(value, 2) OVER history),
         coalesce(lead(value) OVER history, lag(value, 2) OVER history)]::DOUBLE[] AS beside
    FROM ${valued_observations}
    WINDOW history AS (PARTITION BY series_id ORDER BY observation_date)
), steps AS (
    SELECT series_id, median(abs(number - previous)) AS usual_step
    FROM neighbours
    WHERE number * previous <= 0 OR previous / number BETWEEN 1 / sqrt(10) AND sqrt(10)
    GROUP BY series_id
), trials AS (
    SELECT *, value || 'e' || places AS moved
    FROM neighbours LEFT JOIN steps USING (series_id), range(-15, 16) shifts (places)
    WHERE places <> 0 AND abs(number * pow(10, places) / beside[1] - 1) < 0.6
)
SELECT series_id, observation_date, value, places::INT AS places,
    try_cast(try_cast(moved AS DECIMAL(38, 20)) AS DECIMAL(15, 4)) AS suggested_value
FROM trials
WHERE len([x FOR x IN beside
    IF abs(moved::DOUBLE - x) <= least(greatest(0.1 * abs(x), 5 * usual_step), abs(x) / 2)
    AND abs(number - x) > 2 * greatest(0.1 * abs(x), 5 * usual_step)]) = 2
