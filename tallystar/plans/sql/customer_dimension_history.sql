WITH days AS (
    SELECT customer_id, sale_date AS day, count(*) AS sales, sum(net_revenue) AS revenue
    FROM {line_amounts(extract_sales)} GROUP BY ALL
), winners AS (
    SELECT customer_id, day, attribute, coalesce(nullif(given, ''), 'Unknown') AS value
    FROM days JOIN {extract_sales} USING (customer_id),
         LATERAL (VALUES (1, customer_name), (2, customer_segment), (3, city), (4, state)) AS ballot(attribute, given)
    WHERE sale_date <= day
    GROUP BY customer_id, day, attribute, given
    QUALIFY row_number() OVER (PARTITION BY customer_id, day, attribute
                               ORDER BY nullif(given, '') IS NULL, count(*) DESC, given) = 1
), described AS (
    SELECT *, won IS DISTINCT FROM lag(won) OVER (PARTITION BY customer_id ORDER BY day) AS is_new
    FROM (SELECT customer_id, day, list(value ORDER BY attribute) AS won FROM winners GROUP BY ALL)
    JOIN days USING (customer_id, day)
)
SELECT customer_id, version, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY customer_id ORDER BY version) - 1 AS valid_to,
       won[1] AS customer_name, won[2] AS segment, won[3] AS city, won[4] AS state,
       sum(sales)::BIGINT AS transactions, sum(revenue)::DECIMAL(24, 2) AS revenue
FROM (SELECT *, (sum(is_new::INT) OVER (PARTITION BY customer_id ORDER BY day))::INT AS version FROM described)
GROUP BY customer_id, version, won
