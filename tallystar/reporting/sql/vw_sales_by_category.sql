SELECT category, subcategory, sum(net_revenue)::DECIMAL(24, 2) AS revenue,
       sum(gross_profit)::DECIMAL(24, 2) AS gross_profit, sum(net_quantity)::BIGINT AS units,
       ((sum(discount_pct) * 100000)::BIGINT // count(*) * 0.001)::DECIMAL(24, 2) AS avg_discount_pct
FROM wh_fact JOIN wh_product USING (product_id)
GROUP BY ALL
