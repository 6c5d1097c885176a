SELECT category, segment, count(*) AS transactions,
       if(count(DISTINCT discount_pct) > 1, regr_slope(quantity, discount_pct), NULL) AS slope,
       if(count(DISTINCT discount_pct) > 1, regr_intercept(quantity, discount_pct), NULL) AS intercept,
       if(count(DISTINCT discount_pct) > 1 AND count(DISTINCT quantity) > 1, corr(quantity, discount_pct) ** 2, NULL)
           AS r_squared
FROM wh_fact JOIN wh_product USING (product_id) JOIN wh_customer USING (customer_id)
WHERE quantity > 0 AND discount_pct < 1 AND lower(order_status) <> 'devolvido'
GROUP BY category, segment
