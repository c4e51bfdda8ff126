-- Both percent changes in ten-thousandths, and whether either is too large to store.
WITH bases AS (
    SELECT *, nullif(lag(ticks) OVER history, 0) AS previous,
        nullif(CASE WHEN count(*) OVER (PARTITION BY series_id) > 12
            THEN lag(ticks, 12) OVER history ELSE lag(ticks, 4) OVER history END, 0) AS year_ago
    FROM ${valued_observations}
    WINDOW history AS (PARTITION BY series_id ORDER BY observation_date)
)
SELECT *,
    (2000000 * (ticks - previous) + sign(ticks - previous) * abs(previous)) // (2 * previous) AS mom,
    (2000000 * (ticks - year_ago) + sign(ticks - year_ago) * abs(year_ago)) // (2 * year_ago) AS yoy,
    greatest(abs(mom), abs(yoy), 0) >= 10000000000 AS overflows
FROM bases
