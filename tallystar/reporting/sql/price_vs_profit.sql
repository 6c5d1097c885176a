SELECT product_id, product_name, avg(unit_price) AS avg_unit_price, sum(gross_profit)::DECIMAL(24, 2) AS gross_profit,
       sum(net_quantity)::BIGINT AS units
FROM wh_fact JOIN wh_product USING (product_id)
GROUP BY ALL
