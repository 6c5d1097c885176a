SELECT sale_id, date, year_month, customer_id, customer_name, segment, city, wh_customer.state AS customer_state,
       product_id, product_name, category, subcategory, seller_id, seller_name, seller_team, region, wh_region.state,
       channel, order_status, net_quantity, discount_pct, net_revenue, gross_profit
FROM {dated_facts}
JOIN wh_customer USING (customer_id) JOIN wh_product USING (product_id)
JOIN wh_seller USING (seller_id) JOIN wh_region USING (region_id)
