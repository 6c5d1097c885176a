SELECT * EXCLUDE (year, month_number, month_name) FROM {monthly_summary(delivered_facts)}
