SELECT customer_id, revenue, row_number() OVER ranking AS position,
       (sum(revenue) OVER ranking)::DECIMAL(24, 2) AS cumulative_revenue,
       cumulative_revenue / sum(revenue) OVER () AS cumulative_share,
       CASE WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT customer_id, sum(net_revenue)::DECIMAL(24, 2) AS revenue FROM wh_fact GROUP BY customer_id HAVING revenue > 0)
WINDOW ranking AS (ORDER BY revenue DESC, customer_id)
