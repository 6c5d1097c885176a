WITH RECURSIVE facts AS (
    SELECT customer_id, seller_id, discount_pct, avg(discount_pct) OVER () AS overall FROM wh_fact WHERE discount_pct < 1
), effects AS (
    SELECT DISTINCT 0 AS sweep, seller_id, 0::DOUBLE AS effect FROM facts
    UNION ALL
    SELECT sweep + 1, seller_id, avg(discount_pct - overall - customer_effect)
    FROM (
        SELECT *, avg(discount_pct - overall - effect) OVER (PARTITION BY customer_id) AS customer_effect
        FROM facts JOIN effects USING (seller_id)
        WHERE sweep < 10
    )
    GROUP BY sweep, seller_id
)
SELECT seller_id, count(*) AS transactions, avg(discount_pct) AS avg_discount,
       any_value(overall + effect) AS adjusted_discount
FROM facts JOIN effects USING (seller_id)
WHERE sweep = 10
GROUP BY seller_id
