SELECT struct_pack(segment, category, period) AS cell, *
FROM {period_facts} JOIN wh_customer USING (customer_id) JOIN wh_product USING (product_id)
WHERE grain = 'quarter' AND months_back <> 1
