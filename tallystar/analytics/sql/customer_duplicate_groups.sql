WITH RECURSIVE signatures AS (
    SELECT DISTINCT customer_id, [lower(customer_name), lower(city), lower(state)] AS signature
    FROM {extract_sales}
    WHERE customer_name <> '' AND city <> '' AND state <> ''
), reachable AS (
    SELECT DISTINCT customer_id, customer_id AS reached FROM {extract_sales}
    UNION
    SELECT reachable.customer_id, there.customer_id
    FROM reachable JOIN signatures AS here ON here.customer_id = reached JOIN signatures AS there USING (signature)
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
