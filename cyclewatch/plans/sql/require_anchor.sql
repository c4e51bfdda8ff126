SELECT * FROM ${pivot_by_date} WHERE unemployment_rate IS NOT NULL
