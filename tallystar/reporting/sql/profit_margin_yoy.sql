SELECT product_id, year, quarter, gross_profit, profit_prior_year, profit_yoy, margin, margin_prior_year, margin_yoy
FROM {comparison(product_quarters)}
