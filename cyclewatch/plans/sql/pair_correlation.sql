SELECT economy_id,
    nullif(corr(unemployment_rate, consumer_sentiment), 'nan') AS "Unemployment vs Sentiment",
    nullif(corr(fed_funds_rate, inflation_yoy), 'nan') AS "Fed Rate vs Inflation",
    nullif(corr(consumer_sentiment, retail_sales_yoy), 'nan') AS "Sentiment vs Retail Sales"
FROM ${coverage_filter} GROUP BY economy_id
