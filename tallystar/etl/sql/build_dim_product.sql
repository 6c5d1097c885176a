SELECT member_id AS product_id, won['product_name'] AS product_name, won['category'] AS category,
       won['subcategory'] AS subcategory
FROM {elected(extract_sales)}
WHERE dimension = 'product'
