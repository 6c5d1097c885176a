SELECT *
FROM {customer_dimension(delivered_sales)}
JOIN (SELECT customer_id, count(*) AS sales_seen FROM {delivered_sales} GROUP BY customer_id) USING (customer_id)
