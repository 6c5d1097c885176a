-- The exported facts in the warehouse types, null where a value cannot take its type.
WITH numerals AS (
    SELECT line_no, COLUMNS('_id$|quantity$'), channel, order_status,
           regexp_extract(COLUMNS('_(price|pct|revenue|amount|cost|profit)$'),
                          '^[\pZ\t-\r\x85]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\pZ\t-\r\x85]*$', 1)
    FROM staged_fact
), typed AS (
    SELECT line_no, sale_id, date_id, customer_id, product_id, seller_id, region_id, channel, order_status,
           try_cast(unit_price AS DECIMAL(12, 2)) AS unit_price,
           try_cast(quantity AS INTEGER) AS quantity,
           try_cast(net_quantity AS INTEGER) AS net_quantity,
           try_cast(discount_pct AS DECIMAL(8, 4)) AS discount_pct,
           try_cast(gross_revenue AS DECIMAL(14, 2)) AS gross_revenue,
           try_cast(discount_amount AS DECIMAL(14, 2)) AS discount_amount,
           try_cast(net_revenue AS DECIMAL(14, 2)) AS net_revenue,
           try_cast(unit_cost AS DECIMAL(12, 2)) AS unit_cost,
           try_cast(total_cost AS DECIMAL(14, 2)) AS total_cost,
           try_cast(gross_profit AS DECIMAL(14, 2)) AS gross_profit,
           try_cast(margin_pct AS DECIMAL(8, 2)) AS margin_pct
    FROM numerals
)
SELECT *, line_no IN (
    SELECT line_no FROM typed
    WHERE COLUMNS(*) IS NOT NULL AND length(sale_id) <= 20 AND length(channel) <= 30 AND length(order_status) <= 20
) AS well_formed
FROM typed
