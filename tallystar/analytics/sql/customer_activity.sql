SELECT customer_id, ((SELECT max(date) FROM wh_date) - max(date))::INTEGER AS recency_days, count(*) AS transactions,
       sum(net_revenue)::DECIMAL(24, 2) AS revenue
FROM {dated_facts}
GROUP BY customer_id
