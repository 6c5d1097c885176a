SELECT sale_id, strftime(sale_date, '%Y%m%d')::BIGINT AS date_id, customer_id, product_id, seller_id, region_id,
       channel, order_status, unit_price, quantity, net_quantity, discount_pct, gross_revenue, discount_amount,
       net_revenue, unit_cost, total_cost, gross_profit, margin_pct
FROM {line_amounts(input)}
