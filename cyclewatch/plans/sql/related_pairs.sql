-- The two sides of each watched relationship, for every row of `measures`.
SELECT economy_id, observation_date, unnest([
    {relationship: 'Unemployment vs Sentiment', x: unemployment_rate, y: consumer_sentiment},
    {relationship: 'Fed Rate vs Inflation', x: fed_funds_rate, y: inflation_yoy},
    {relationship: 'Sentiment vs Retail Sales', x: consumer_sentiment, y: retail_sales_yoy}
], recursive := true)
FROM measures
