SELECT new.*, CASE WHEN old.customer_id IS NULL THEN 'inserted' WHEN new = old THEN 'unchanged' ELSE 'updated' END AS action
FROM {acceptable_customers} AS new LEFT JOIN wh_customer AS old ON new.customer_id = old.customer_id
UNION ALL
SELECT *, 'untouched' FROM wh_customer ANTI JOIN {acceptable_customers} USING (customer_id)
