SELECT *
FROM ${calculated_metrics}
QUALIFY count(*) OVER (PARTITION BY series_id ORDER BY observation_date DESC) <= 12
