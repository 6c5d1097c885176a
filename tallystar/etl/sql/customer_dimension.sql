SELECT member_id AS customer_id, won['customer_name'] AS customer_name, won['segment'] AS segment,
       won['city'] AS city, won['state'] AS state
FROM {elected(input)}
WHERE dimension = 'customer'
