SELECT * FROM {fact_columns(extract_sales)}
