SELECT 'wh_fact' AS table_name, count(*) AS row_count,
       coalesce(sum(length(sale_id || channel || order_status)), 0)::BIGINT AS text_chars,
       sum(net_revenue)::DECIMAL(24, 2) AS revenue
FROM wh_fact
UNION ALL
SELECT 'wh_customer', count(*), coalesce(sum(length(customer_name || segment || city || state)), 0)::BIGINT, NULL
FROM wh_customer
UNION ALL
SELECT 'wh_product', count(*), coalesce(sum(length(product_name || category || subcategory)), 0)::BIGINT, NULL
FROM wh_product
UNION ALL
SELECT 'wh_seller', count(*), coalesce(sum(length(seller_name || seller_team)), 0)::BIGINT, NULL FROM wh_seller
UNION ALL
SELECT 'wh_region', count(*), coalesce(sum(length(region || state)), 0)::BIGINT, NULL FROM wh_region
UNION ALL
SELECT 'wh_date', count(*), coalesce(sum(length(quarter || month_name || year_month || weekday_name)), 0)::BIGINT, NULL
FROM wh_date
