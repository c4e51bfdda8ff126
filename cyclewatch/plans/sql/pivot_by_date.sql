SELECT * EXCLUDE (reporting)
FROM ${daily_measures}
WHERE list_has_any(reporting, [
    'GDP', 'UNRATE', 'CPIAUCSL', 'FEDFUNDS', 'UMCSENT', 'HOUST', 'RSXFS', 'INDPRO', 'T10Y2Y', 'ICSA',
    'PCEPI', 'PAYEMS'
])
