-- The signal for a spread from `low` up to, but not including, `high`.
SELECT * FROM (VALUES
    ('-inf'::DOUBLE, 0, '🔴 INVERTED - Recession Signal'),
    (0, 0.25, '🟡 WARNING - Flat Curve'),
    (0.25, 0.75, '🟢 NORMAL'),
    (0.75, 'inf'::DOUBLE, '🟢 STEEP - Growth Signal')
) bands (low, high, signal)
