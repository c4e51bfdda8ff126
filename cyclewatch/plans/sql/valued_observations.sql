-- Observations with a value, which is also given in whole ten-thousandths for exact arithmetic.
-- Throughout these files, (2 * n + sign(n) * d) // (2 * d) is n / d rounded half away from zero.
SELECT *, (value::DECIMAL(30, 4) * 10000)::HUGEINT AS ticks
FROM observations
WHERE value IS NOT NULL
