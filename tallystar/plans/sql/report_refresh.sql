SELECT year, revenue, gross_profit, margin, transactions, revenue_yoy, profit_yoy, margin_yoy, transactions_yoy
FROM {comparison(extract_years)}
