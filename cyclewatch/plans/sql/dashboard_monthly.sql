SELECT * EXCLUDE (reported) FROM ${monthly_measures} WHERE unemployment_rate IS NOT NULL
