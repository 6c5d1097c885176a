SELECT member_id AS seller_id, won['seller_name'] AS seller_name, won['seller_team'] AS seller_team
FROM {elected(extract_sales)}
WHERE dimension = 'seller'
