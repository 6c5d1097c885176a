SELECT sale_id, year, date, customer_id, product_id, seller_id, region_id, net_revenue
FROM {dated_facts}
WHERE quarter = 'Q4' AND year = (SELECT max(year) - 1 FROM wh_date)
