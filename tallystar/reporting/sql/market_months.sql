SELECT struct_pack(region, channel, year_month := period) AS cell, *
FROM {period_facts} JOIN wh_region USING (region_id)
WHERE grain = 'month' AND months_back <> 1
