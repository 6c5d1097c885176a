SELECT * FROM {warehouse_fact_upsert} JOIN wh_date USING (date_id)
