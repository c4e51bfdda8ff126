SELECT economy_id, observation_date, gdp_growth_yoy, reported FROM ${monthly_measures}
