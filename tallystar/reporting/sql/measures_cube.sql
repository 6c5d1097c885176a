SELECT year, region, category, channel, sum(net_revenue)::DECIMAL(24, 2) AS revenue,
       sum(gross_profit)::DECIMAL(24, 2) AS gross_profit, sum(net_quantity)::BIGINT AS units,
       count(DISTINCT sale_id) AS transactions, count(DISTINCT customer_id) AS active_customers,
       sum(gross_profit) / nullif(revenue, 0) AS margin, avg(discount_pct) AS avg_discount,
       revenue / active_customers AS revenue_per_customer
FROM {dated_facts} JOIN wh_region USING (region_id) JOIN wh_product USING (product_id)
GROUP BY CUBE (year, region, category, channel)
HAVING count(*) > 0
