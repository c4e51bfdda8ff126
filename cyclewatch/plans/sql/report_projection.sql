SELECT *
FROM ${report_snapshot} report (
    series_id, position,
    "Indicator", "Current Value", "Units", "MoM Change %", "YoY Change %", "Status", "As Of"
)
