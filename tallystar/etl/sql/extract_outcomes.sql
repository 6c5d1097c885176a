-- What becomes of every row of the extract, with a few columns of those that become facts.
SELECT line_no, decided.outcome, sale.sale_id, sale.customer_name, sale.category, sale.seller_team, sale.net_revenue
FROM {row_outcomes(extract_rows)} decided LEFT JOIN {line_amounts(extract_sales)} sale USING (line_no)
