SELECT line_no, unit_price, quantity, discount_pct, unit_cost, order_status FROM {typed_export} WHERE well_formed
