WITH readings AS (FROM ${calculated_metrics} LEFT JOIN series_catalog USING (series_id)),
numbers AS (
    UNPIVOT readings
    ON value, mom_change, yoy_change, rolling_avg_3m, rolling_avg_12m, z_score, percentile_rank
    INTO NAME metric VALUE number
), winners AS (
    SELECT series_id, observation_date, rule_id, label
    FROM numbers JOIN label_rules rules USING (metric)
    WHERE (rules.indicator IS NULL OR rules.indicator = numbers.indicator)
        AND coalesce(number >= lower_bound, true) AND coalesce(number < upper_bound, true)
    QUALIFY row_number() OVER (PARTITION BY series_id, observation_date ORDER BY priority, rule_id) = 1
)
SELECT series_id, observation_date, rule_id, coalesce(label, 'unlabelled') AS label
FROM readings LEFT JOIN winners USING (series_id, observation_date)
