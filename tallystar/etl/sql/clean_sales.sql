SELECT sale_id, sale_date, customer_id, customer_name, customer_segment, city, state, region, region_id,
       product_id, product_name, category, subcategory, unit_price, quantity, discount_pct, unit_cost,
       seller_id, seller_name, seller_team, channel, order_status
FROM {extract_sales}
