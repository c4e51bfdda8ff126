SELECT economy_id, date_diff('month', spreads.month_date, outcomes.month_date)::INT AS horizon_months,
    count(*) FILTER (spread < 0 AND in_recession = 1) AS hits,
    count(*) FILTER (spread < 0 AND in_recession = 0) AS false_alarms,
    count(*) FILTER (spread >= 0 AND in_recession = 1) AS misses,
    count(*) FILTER (spread >= 0 AND in_recession = 0) AS quiet,
    hits / nullif(hits + false_alarms, 0) AS signal_precision,
    hits / nullif(hits + misses, 0) AS signal_recall
FROM ${monthly_spreads} spreads JOIN recession_labels outcomes USING (economy_id)
WHERE horizon_months IN (6, 12, 18, 24) AND in_recession IN (0, 1)
GROUP BY economy_id, horizon_months
