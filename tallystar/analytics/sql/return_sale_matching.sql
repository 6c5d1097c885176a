SELECT r.sale_id, r.customer_id, r.product_id, r.date AS return_date, -r.net_revenue AS returned_revenue,
       p.sale_id AS purchase_sale_id, p.date AS purchase_date, p.seller_id AS purchase_seller_id,
       (r.date - p.date)::INT AS days_to_return
FROM {dated_facts} r
LEFT JOIN (FROM {dated_facts} WHERE lower(order_status) <> 'devolvido') p
       ON p.customer_id = r.customer_id AND p.product_id = r.product_id AND p.date <= r.date
WHERE lower(r.order_status) = 'devolvido'
QUALIFY row_number() OVER (PARTITION BY r.sale_id ORDER BY p.date DESC, p.sale_id DESC) = 1
