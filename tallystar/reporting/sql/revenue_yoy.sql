SELECT customer_id, year_month, revenue, revenue_prior_year, revenue_yoy FROM {comparison(customer_months)}
