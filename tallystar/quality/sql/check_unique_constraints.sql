SELECT 'staged_fact' AS table_name, 'sale_id' AS column_name, sale_id AS key_value, count(*) AS copies
FROM staged_fact GROUP BY sale_id HAVING count(sale_id) > 1
UNION ALL
SELECT 'wh_date', 'date', date::VARCHAR, count(*) FROM wh_date GROUP BY date HAVING count(date) > 1
