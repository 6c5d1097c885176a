SELECT struct_pack(customer_id, year_month := period) AS cell, *
FROM {period_facts}
WHERE grain = 'month' AND months_back <> 1
