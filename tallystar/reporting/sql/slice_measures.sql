SELECT year, category, seller_team, sum(net_revenue)::DECIMAL(24, 2) AS revenue,
       sum(gross_revenue)::DECIMAL(24, 2) AS gross_revenue, sum(gross_profit)::DECIMAL(24, 2) AS gross_profit,
       sum(total_cost)::DECIMAL(24, 2) AS total_cost, sum(net_quantity)::BIGINT AS units,
       count(DISTINCT sale_id) AS transactions, count(DISTINCT customer_id) AS active_customers,
       revenue / transactions AS avg_ticket, sum(gross_profit) / nullif(revenue, 0) AS margin,
       avg(discount_pct) AS avg_discount, revenue / active_customers AS revenue_per_customer
FROM {dated_facts}
JOIN wh_customer USING (customer_id) JOIN wh_product USING (product_id)
JOIN wh_seller USING (seller_id) JOIN wh_region USING (region_id)
WHERE region IN ('Sudeste', 'Sul') AND segment <> 'Unknown' AND NOT is_weekend
GROUP BY year, category, seller_team
