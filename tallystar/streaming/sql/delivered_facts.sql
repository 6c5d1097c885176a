SELECT *, year(sale_date) AS year, month(sale_date) AS month_number, monthname(sale_date) AS month_name,
       strftime(sale_date, '%Y-%m') AS year_month, received_at::DATE - sale_date AS delay_days
FROM {line_amounts(delivered_sales)}
