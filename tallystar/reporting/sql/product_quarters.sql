SELECT struct_pack(product_id, year := period[:4]::SMALLINT, quarter := period[6:]) AS cell, *
FROM {period_facts}
WHERE grain = 'quarter' AND months_back <> 1
