WITH probe AS (FROM wh_fact LEFT JOIN wh_date USING (date_id) ORDER BY sale_id DESC LIMIT 1)
SELECT lookup, f.sale_id, f.date_id, f.customer_id, f.product_id, f.seller_id, f.region_id, f.order_status,
       f.net_quantity, f.net_revenue
FROM (FROM {warehouse_fact_upsert} LEFT JOIN wh_date USING (date_id)) f, probe p, LATERAL (VALUES
    ('sale_id', f.sale_id = p.sale_id),
    ('date_id', f.date_id = p.date_id),
    ('year_month', f.year_month = p.year_month),
    ('customer_id', f.customer_id = p.customer_id),
    ('product_id', f.product_id = p.product_id),
    ('seller_id', f.seller_id = p.seller_id),
    ('region_id', f.region_id = p.region_id)) AS asked(lookup, found)
WHERE found
