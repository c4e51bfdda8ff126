SELECT *, row_number() OVER (ORDER BY observation_date, economy_id) AS position FROM ${dashboard_wide}
