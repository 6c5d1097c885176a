SELECT * FROM wh_fact JOIN wh_date USING (date_id)
