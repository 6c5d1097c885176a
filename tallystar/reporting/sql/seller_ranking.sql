SELECT seller_name, seller_team, sum(net_revenue)::DECIMAL(24, 2) AS revenue,
       sum(gross_profit)::DECIMAL(24, 2) AS gross_profit, count(DISTINCT sale_id) AS transactions
FROM wh_fact JOIN wh_seller USING (seller_id)
GROUP BY ALL
ORDER BY revenue DESC, seller_name, seller_team
