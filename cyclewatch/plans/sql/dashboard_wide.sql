SELECT * EXCLUDE (pce_yoy, payroll_mom, reporting) FROM ${daily_measures}
