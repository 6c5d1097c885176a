SELECT * FROM {customer_dimension(extract_sales)}
