WITH keys AS (
    SELECT 'staged_customer' AS table_name, customer_id AS id, count(*) AS copies FROM staged_customer GROUP BY ALL
    UNION ALL SELECT 'wh_product', product_id, count(*) FROM wh_product GROUP BY ALL
    UNION ALL SELECT 'wh_seller', seller_id, count(*) FROM wh_seller GROUP BY ALL
    UNION ALL SELECT 'wh_region', region_id, count(*) FROM wh_region GROUP BY ALL
    UNION ALL SELECT 'wh_date', date_id, count(*) FROM wh_date GROUP BY ALL
)
SELECT table_name, split_part(table_name, '_', 2) || '_id' AS column_name,
       coalesce(sum(copies), 0)::BIGINT AS row_count, count(id) FILTER (copies > 1) AS violations,
       coalesce(sum(copies - 1) FILTER (id IS NOT NULL), 0)::BIGINT AS surplus_rows
FROM unnest(['staged_customer', 'wh_product', 'wh_seller', 'wh_region', 'wh_date']) AS t(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
