WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support
    FROM (SELECT DISTINCT [customer_id, seller_id, date_id] AS basket, product_id FROM wh_fact
          WHERE lower(order_status) <> 'devolvido')
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets, a.support AS baskets_a,
       b.support AS baskets_b, baskets * (SELECT count(DISTINCT basket) FROM items) / (baskets_a * baskets_b) AS lift
FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING count(*) > 1
