SELECT line_no, sale_date, strftime(sale_date, '%Y%m%d')::BIGINT AS date_id, customer_id, region_id, product_id,
       quantity, seller_id, unit_price, discount_pct, unit_cost,
       len([fault FOR fault IN faults IF fault[1] <> 'null_key']) = 0 AS is_valid
FROM {typed_rows(extract_rows)}
