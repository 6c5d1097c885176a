SELECT member_id AS region_id, won['region'] AS region, won['state'] AS state
FROM {elected(extract_sales)}
WHERE dimension = 'region'
