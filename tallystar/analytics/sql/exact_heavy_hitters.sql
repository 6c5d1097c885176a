-- The ids with at least 0.2% of the facts, found by counting every id.
SELECT column_name, key_value, count(*) AS transactions
FROM wh_fact UNPIVOT (key_value FOR column_name IN (customer_id, product_id, seller_id, region_id))
GROUP BY ALL
HAVING count(*) >= 0.002 * (SELECT count(*) FROM wh_fact)
