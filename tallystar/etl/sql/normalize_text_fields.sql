SELECT line_no, customer_name, customer_segment, city, state, region, product_name, category, subcategory,
       seller_name, seller_team, channel, order_status
FROM {typed_rows(extract_rows)}
