SELECT struct_pack(channel, grain, period) AS cell, * FROM {period_facts} WHERE months_back <> 1
