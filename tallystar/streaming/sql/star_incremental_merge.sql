SELECT *
FROM {customer_dimension(history_sales)}
JOIN (
    SELECT customer_id, count(*) AS transactions, count(received_at) AS new_transactions,
           sum(net_revenue)::DECIMAL(24, 2) AS revenue, max(sale_date) AS last_purchase
    FROM {line_amounts(history_sales)}
    GROUP BY customer_id
) USING (customer_id)
