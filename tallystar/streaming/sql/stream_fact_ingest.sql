SELECT * FROM {fact_columns(delivered_sales)}
