SELECT line_no, 'customer_id' AS column_name, sale_id, customer_id AS key_value
FROM staged_fact ANTI JOIN staged_customer USING (customer_id)
UNION ALL SELECT line_no, 'product_id', sale_id, product_id FROM staged_fact ANTI JOIN wh_product USING (product_id)
UNION ALL SELECT line_no, 'seller_id', sale_id, seller_id FROM staged_fact ANTI JOIN wh_seller USING (seller_id)
UNION ALL SELECT line_no, 'region_id', sale_id, region_id FROM staged_fact ANTI JOIN wh_region USING (region_id)
UNION ALL SELECT line_no, 'date_id', sale_id, date_id FROM staged_fact ANTI JOIN wh_date USING (date_id)
