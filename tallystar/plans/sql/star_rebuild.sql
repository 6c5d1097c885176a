SELECT 'fact_sales' AS table_name, count(*) AS row_count, sum(net_revenue)::DECIMAL(24, 2) AS revenue
FROM {build_fact_sales}
UNION ALL SELECT 'raw', count(*), NULL FROM raw_extract
UNION ALL SELECT 'rejected', count(*), NULL FROM {quarantine_bad_rows}
UNION ALL SELECT 'clean', count(*), NULL FROM {clean_sales}
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id), NULL FROM {clean_sales}
UNION ALL SELECT 'dim_product', count(DISTINCT product_id), NULL FROM {clean_sales}
UNION ALL SELECT 'dim_seller', count(DISTINCT seller_id), NULL FROM {clean_sales}
UNION ALL SELECT 'dim_region', count(DISTINCT region_id), NULL FROM {clean_sales}
UNION ALL SELECT 'dim_date', count(*), NULL FROM {build_dim_date}
