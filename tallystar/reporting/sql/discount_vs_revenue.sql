SELECT discount_pct, sum(net_revenue)::DECIMAL(24, 2) AS revenue, sum(gross_revenue)::DECIMAL(24, 2) AS gross_revenue,
       count(DISTINCT sale_id) AS transactions
FROM wh_fact
GROUP BY discount_pct
