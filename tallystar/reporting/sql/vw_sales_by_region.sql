SELECT region, state, sum(net_revenue)::DECIMAL(24, 2) AS revenue, sum(gross_profit)::DECIMAL(24, 2) AS gross_profit,
       sum(net_quantity)::BIGINT AS units, count(DISTINCT sale_id) AS transactions
FROM wh_fact JOIN wh_region USING (region_id)
GROUP BY ALL
