SELECT economy_id, observation_date, round(m.consumer_sentiment, 1)::DECIMAL(15, 1) AS consumer_sentiment,
    round(m.retail_sales_yoy, 2)::DECIMAL(10, 2) AS retail_sales_yoy,
    round(housing_starts, 0)::DECIMAL(15, 0) AS housing_starts,
    CASE WHEN m.consumer_sentiment > 80 AND m.retail_sales_yoy > 3 THEN '🟢 Confident'
        WHEN m.consumer_sentiment > 60 AND m.retail_sales_yoy > 0 THEN '🟡 Cautious'
        ELSE '🔴 Pessimistic' END AS consumer_health
FROM ${daily_measures} m
WHERE year(observation_date) >= 2020 AND m.consumer_sentiment IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY economy_id ORDER BY observation_date DESC) <= 24
