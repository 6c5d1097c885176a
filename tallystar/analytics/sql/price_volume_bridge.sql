WITH yearly AS (
    SELECT product_id, year, sum(net_revenue) AS r, sum(net_quantity) AS u FROM {dated_facts} GROUP BY ALL
), paired AS (
    SELECT product_id, year, coalesce(now.r, 0) AS r1, coalesce(now.u, 0) AS u1, coalesce(earlier.r, 0) AS r0,
           coalesce(earlier.u, 0) AS u0, u0 > 0 AND u1 > 0 AS continuing
    FROM yearly AS now FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM yearly) AS earlier USING (product_id, year)
)
SELECT category, year::SMALLINT AS year, sum(r1 - r0)::DECIMAL(24, 2) AS revenue_change,
       sum(if(continuing, (u1 - u0)::DOUBLE * r0 / u0, 0)) AS volume_effect,
       sum(if(continuing, r1 - u1::DOUBLE * r0 / u0, 0)) AS price_effect,
       sum(if(continuing, 0, r1 - r0))::DECIMAL(24, 2) AS assortment_effect
FROM paired JOIN wh_product USING (product_id)
WHERE year IN (SELECT year FROM wh_date) AND year > (SELECT min(year) FROM wh_date)
GROUP BY ALL
