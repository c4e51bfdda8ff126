SELECT * FROM ${dashboard_wide}
