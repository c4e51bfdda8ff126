WITH prices AS (
    SELECT economy_id, date_trunc('month', observation_date) AS month, avg(value) AS price
    FROM observations
    JOIN (SELECT economy_id, min(series_id) AS series_id FROM series_catalog WHERE indicator = 'CPIAUCSL' GROUP BY 1)
        USING (series_id)
    WHERE value IS NOT NULL
    GROUP BY ALL
), periods AS (
    SELECT economy_id, 'RSXFS' AS indicator, month AS period, price FROM prices
    UNION ALL
    SELECT economy_id, 'GDP', date_trunc('quarter', month), avg(price) FROM prices GROUP BY ALL HAVING count(*) = 3
), readings AS (
    SELECT *, date_trunc(if(indicator = 'GDP', 'quarter', 'month'), observation_date) AS period
    FROM observations JOIN series_catalog USING (series_id)
    WHERE indicator IN ('GDP', 'RSXFS') AND value IS NOT NULL
), restated AS (
    SELECT economy_id, series_id, observation_date, value, price,
        CASE WHEN base > 0 AND price > 0 THEN value * base / price END AS real_value
    FROM readings
    LEFT JOIN periods USING (economy_id, indicator, period)
    LEFT JOIN (SELECT economy_id, arg_max(price, month) AS base FROM prices GROUP BY 1) USING (economy_id)
)
SELECT now.*, (now.real_value / nullif(past.real_value, 0) - 1) * 100 AS real_growth_yoy
FROM restated now
LEFT JOIN restated past ON now.series_id = past.series_id
    AND year(now.observation_date) = year(past.observation_date) + 1
    AND strftime(now.observation_date, '%m-%d') = strftime(past.observation_date, '%m-%d')
