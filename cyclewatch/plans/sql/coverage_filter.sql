SELECT economy_id, observation_date, unemployment_rate, consumer_sentiment, fed_funds_rate,
    inflation_yoy, retail_sales_yoy, len(reporting) AS n_series
FROM ${daily_measures}
WHERE year(observation_date) >= 2010 AND n_series >= 4
