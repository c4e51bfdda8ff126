WITH metrics AS (FROM ${calculated_metrics})
SELECT * FROM ${aligned_measures}
