WITH means AS (
    SELECT series_id, date_trunc('month', observation_date)::DATE AS month_date, avg(value) AS value
    FROM ${valued_observations} JOIN series_metadata USING (series_id)
    WHERE frequency = 'M' AND seasonal_adjustment = 'NSA'
    GROUP BY ALL
), around AS (
    SELECT centre.*, other.value AS other_value,
        abs(date_diff('month', centre.month_date, other.month_date)) AS distance
    FROM means centre JOIN means other USING (series_id) WHERE distance <= 6
), trends AS (
    SELECT series_id, month_date, value, month(month_date) AS season,
        CASE WHEN count(*) = 13 THEN sum(other_value / if(distance = 6, 24, 12)) END AS trend
    FROM around GROUP BY series_id, month_date, value
), effects AS (
    SELECT series_id, season,
        avg(value - trend) - avg(avg(value - trend)) OVER (PARTITION BY series_id) AS seasonal
    FROM trends WHERE trend IS NOT NULL GROUP BY series_id, season
    QUALIFY count(*) OVER (PARTITION BY series_id) = 12
)
SELECT series_id, month_date, value, trend, seasonal, value - seasonal AS adjusted
FROM trends JOIN effects USING (series_id, season)
