SELECT series_id, position, title, round(current_value, 2)::DECIMAL(15, 2) AS current_value, units,
    round(mom_change, 2)::DECIMAL(10, 2) AS mom_change,
    round(yoy_change, 2)::DECIMAL(10, 2) AS yoy_change, status, as_of_date
FROM ${order_by_category_title}
