SELECT customer_id, sum(net_revenue)::DECIMAL(24, 2) AS lifetime_revenue,
       sum(gross_profit)::DECIMAL(24, 2) AS lifetime_profit, count(*) AS transactions,
       min(sale_date) AS first_purchase, max(sale_date) AS last_purchase
FROM {line_amounts(history_sales)}
GROUP BY customer_id
