WITH documents AS (
    SELECT 'staged_fact' AS table_name, to_json(s) AS given, to_json(t) AS typed
    FROM staged_fact AS s JOIN {typed_export} AS t ON s.line_no = t.line_no
    UNION ALL SELECT 'staged_customer', to_json(t), to_json(t) FROM staged_customer AS t
    UNION ALL SELECT 'wh_product', to_json(t), to_json(t) FROM wh_product AS t
    UNION ALL SELECT 'wh_seller', to_json(t), to_json(t) FROM wh_seller AS t
    UNION ALL SELECT 'wh_region', to_json(t), to_json(t) FROM wh_region AS t
    UNION ALL SELECT 'wh_date', to_json(t), to_json(t) FROM wh_date AS t
), limits(column_name, most) AS (
    VALUES ('state', 2), ('quarter', 2), ('year_month', 7), ('sale_id', 20), ('order_status', 20), ('month_name', 20),
           ('weekday_name', 20), ('channel', 30), ('segment', 30), ('seller_team', 30), ('region', 30),
           ('category', 60), ('subcategory', 60), ('city', 80), ('customer_name', 100), ('seller_name', 100),
           ('product_name', 120)
)
SELECT table_name, column_name, count(given) - count(given ->> column_name) AS null_count,
       count(*) FILTER (length(given ->> column_name) > most) AS too_long,
       count(given ->> column_name) - count(typed ->> column_name) AS bad_number
FROM (SELECT table_name, column_name FROM information_schema.columns)
LEFT JOIN documents USING (table_name)
LEFT JOIN limits USING (column_name)
WHERE table_name IN ('staged_fact', 'staged_customer', 'wh_product', 'wh_seller', 'wh_region', 'wh_date')
  AND column_name <> 'line_no'
GROUP BY table_name, column_name
