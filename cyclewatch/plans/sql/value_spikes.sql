WITH steps AS (
    SELECT *, ticks - lag(ticks) OVER (PARTITION BY series_id ORDER BY observation_date) AS size
    FROM ${valued_observations}
), centred AS (
    SELECT *, size - median(size) OVER (PARTITION BY series_id) AS excess FROM steps
), scaled AS (
    SELECT *, median(abs(excess)) OVER (PARTITION BY series_id) AS usual FROM centred
)
SELECT series_id, observation_date, value, (size * 0.0001)::DECIMAL(16, 4) AS step, excess / usual AS score
FROM scaled WHERE usual > 0 AND abs(excess) > 10 * usual
