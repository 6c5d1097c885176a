-- The facts of the extract that the warehouse accepts, with their calendar rows.
SELECT *
FROM (SELECT * FROM {build_fact_sales} WHERE COLUMNS(*) IS NOT NULL)
JOIN {build_dim_date} USING (date_id)
WHERE length(sale_id) <= 20 AND length(channel) <= 30 AND length(order_status) <= 20
  AND try_cast(quantity AS INTEGER) IS NOT NULL AND try_cast(net_quantity AS INTEGER) IS NOT NULL
  AND customer_id IN (SELECT customer_id FROM {build_dim_customer}
                      WHERE length(customer_name) <= 100 AND length(segment) <= 30
                        AND length(city) <= 80 AND length(state) <= 2)
  AND product_id IN (SELECT product_id FROM {build_dim_product}
                     WHERE length(product_name) <= 120 AND length(category) <= 60 AND length(subcategory) <= 60)
  AND seller_id IN (SELECT seller_id FROM {build_dim_seller}
                    WHERE length(seller_name) <= 100 AND length(seller_team) <= 30)
  AND region_id IN (SELECT region_id FROM {build_dim_region} WHERE length(region) <= 30 AND length(state) <= 2)
