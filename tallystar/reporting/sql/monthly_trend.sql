SELECT * FROM {vw_sales_monthly} ORDER BY year, month_number
