SELECT new.*, CASE WHEN old.sale_id IS NULL THEN 'inserted' WHEN new = old THEN 'unchanged' ELSE 'updated' END AS action
FROM {warehouse_load} AS new LEFT JOIN wh_fact AS old ON new.sale_id = old.sale_id
UNION ALL
SELECT *, 'untouched' FROM wh_fact ANTI JOIN {warehouse_load} USING (sale_id)
