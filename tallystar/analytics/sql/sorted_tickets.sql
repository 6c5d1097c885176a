-- All sale values of each category and year, for finding the true rank of an estimated quantile.
SELECT category, year, list(net_revenue ORDER BY net_revenue) AS tickets
FROM {dated_facts} JOIN wh_product USING (product_id)
GROUP BY ALL
