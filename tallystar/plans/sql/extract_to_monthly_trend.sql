SELECT * FROM {monthly_summary(loaded_extract)} ORDER BY year, month_number
