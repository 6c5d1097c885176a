SELECT dimension, member, sum(net_revenue)::DECIMAL(24, 2) AS revenue, sum(gross_profit)::DECIMAL(24, 2) AS gross_profit,
       sum(gross_profit) / nullif(revenue, 0) AS margin, count(DISTINCT sale_id) AS transactions
FROM (
    SELECT *, unnest(['month', 'product', 'category', 'region', 'seller']) AS dimension,
           unnest([year_month, product_name, category, region, seller_name]) AS member
    FROM {dated_facts} JOIN wh_product USING (product_id) JOIN wh_region USING (region_id) JOIN wh_seller USING (seller_id)
)
GROUP BY dimension, member
