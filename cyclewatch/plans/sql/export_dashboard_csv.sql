SELECT * FROM ${dashboard_wide} WHERE year(observation_date) >= 2010
