SELECT product_id, category, count(*) AS transactions, count(*) FILTER (returned) AS return_count,
       return_count / transactions AS return_rate, coalesce(sum(quantity) FILTER (returned), 0)::BIGINT AS returned_units,
       coalesce(-sum(net_revenue) FILTER (returned), 0)::DECIMAL(24, 2) AS returned_revenue,
       sum(return_count) OVER (PARTITION BY category) / sum(transactions) OVER (PARTITION BY category)
           AS category_return_rate
FROM (SELECT *, lower(order_status) = 'devolvido' AS returned FROM wh_fact) JOIN wh_product USING (product_id)
GROUP BY product_id, category
