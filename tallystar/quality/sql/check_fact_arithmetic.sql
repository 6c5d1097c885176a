SELECT line_no, column_name, sale_id, stored::DECIMAL(14, 2) AS stored_value, expected::DECIMAL(14, 2) AS expected_value
FROM {typed_export} AS s JOIN {line_amounts(exported_inputs)} AS e USING (line_no), LATERAL (VALUES
    ('net_quantity', s.net_quantity, e.net_quantity),
    ('gross_revenue', s.gross_revenue, e.gross_revenue),
    ('discount_amount', s.discount_amount, e.discount_amount),
    ('net_revenue', s.net_revenue, e.net_revenue),
    ('total_cost', s.total_cost, e.total_cost),
    ('gross_profit', s.gross_profit, e.gross_profit),
    ('margin_pct', s.margin_pct, e.margin_pct)) AS pair(column_name, stored, expected)
WHERE abs(stored - expected) > 0.01
