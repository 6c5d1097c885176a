SELECT wh_customer.*, sum(net_revenue)::DECIMAL(24, 2) AS lifetime_revenue,
       sum(gross_profit)::DECIMAL(24, 2) AS lifetime_profit, count(DISTINCT sale_id) AS transactions,
       min(date) AS first_purchase, max(date) AS last_purchase
FROM {dated_facts} JOIN wh_customer USING (customer_id)
GROUP BY ALL
