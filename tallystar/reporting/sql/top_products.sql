SELECT product_name, category, sum(net_revenue)::DECIMAL(24, 2) AS revenue, sum(gross_profit)::DECIMAL(24, 2) AS gross_profit
FROM wh_fact JOIN wh_product USING (product_id)
GROUP BY ALL
ORDER BY revenue DESC, product_name, category
LIMIT 10
