SELECT *, coalesce(refusal, if(line_no = min(line_no) OVER (PARTITION BY sale_id, refusal), 'loaded', 'duplicate'))
              AS outcome
FROM (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'bad_column'
        WHEN customer_id NOT IN (SELECT customer_id FROM {acceptable_customers})
          OR product_id NOT IN (SELECT product_id FROM wh_product
                                WHERE length(product_name) <= 120 AND length(category) <= 60
                                  AND length(subcategory) <= 60)
          OR seller_id NOT IN (SELECT seller_id FROM wh_seller
                               WHERE length(seller_name) <= 100 AND length(seller_team) <= 30)
          OR region_id NOT IN (SELECT region_id FROM wh_region WHERE length(region) <= 30 AND length(state) <= 2)
          OR date_id NOT IN (SELECT date_id FROM wh_date) THEN 'orphan' END AS refusal
    FROM {typed_export}
)
