SELECT dimension, member, sum(net_revenue)::DECIMAL(24, 2) AS revenue, sum(gross_profit)::DECIMAL(24, 2) AS gross_profit,
       count(DISTINCT sale_id) AS transactions, count(DISTINCT customer_id) AS active_customers
FROM (
    SELECT *, unnest(['customer', 'segment', 'product', 'segment_month']) AS dimension,
           unnest([customer_id::VARCHAR, segment, product_id::VARCHAR, segment || '|' || year_month]) AS member
    FROM {dated_facts} JOIN wh_customer USING (customer_id) JOIN wh_product USING (product_id)
)
GROUP BY dimension, member
