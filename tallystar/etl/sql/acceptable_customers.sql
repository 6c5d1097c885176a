SELECT * EXCLUDE (line_no)
FROM staged_customer
WHERE customer_id IS NOT NULL AND length(customer_name) <= 100 AND length(segment) <= 30
  AND length(city) <= 80 AND length(state) <= 2
QUALIFY line_no = min(line_no) OVER (PARTITION BY customer_id)
