-- The input sales with their amounts. The margin is divided in whole numbers, as DuckDB divides decimals as floats.
WITH exact AS (
    SELECT *, if(lower(order_status) = 'devolvido', -quantity::BIGINT, quantity) AS net_quantity,
           unit_price * net_quantity AS gross, gross - gross * discount_pct AS net, unit_cost * net_quantity AS cost
    FROM {input}
)
SELECT *, try_cast(gross AS DECIMAL(14, 2)) AS gross_revenue,
       try_cast(gross * discount_pct AS DECIMAL(14, 2)) AS discount_amount,
       try_cast(net AS DECIMAL(14, 2)) AS net_revenue,
       try_cast(cost AS DECIMAL(14, 2)) AS total_cost,
       try_cast(net - cost AS DECIMAL(14, 2)) AS gross_profit,
       try_cast(if(net = 0, 0, (((net - cost) * 1000000000)::HUGEINT // (net * 1000000)::HUGEINT)::DECIMAL(30) * 0.001)
                AS DECIMAL(8, 2)) AS margin_pct
FROM exact
