SELECT column_name, count(line_no) AS violations, min(line_no) AS first_line_no
FROM unnest(['sale_id', 'customer_id', 'product_id', 'seller_id']) AS k(column_name)
LEFT JOIN (SELECT * FROM {raw_cells} WHERE value IS NULL) USING (column_name)
GROUP BY column_name
