SELECT region, channel, year_month, transactions, transactions_prior_year, transactions_yoy
FROM {comparison(market_months)}
WHERE year_month[:4]::INTEGER = (SELECT max(year) FROM wh_date)
