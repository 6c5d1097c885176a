SELECT state, year_month,
       (row_number() OVER (PARTITION BY state, year_month ORDER BY sum(net_revenue) DESC, product_name, category))::INTEGER
           AS position,
       product_name, category, sum(net_revenue)::DECIMAL(24, 2) AS revenue, sum(gross_profit)::DECIMAL(24, 2) AS gross_profit
FROM {dated_facts} JOIN wh_region USING (region_id) JOIN wh_product USING (product_id)
GROUP BY state, year_month, product_name, category
QUALIFY position <= 10
