SELECT dimension, member, sum(net_revenue)::DECIMAL(24, 2) AS revenue, sum(gross_profit)::DECIMAL(24, 2) AS gross_profit,
       sum(gross_profit) / nullif(revenue, 0) AS margin
FROM (
    SELECT *, unnest(['region', 'state', 'category', 'channel', 'month']) AS dimension,
           unnest([region, state, category, channel, year_month]) AS member
    FROM {dated_facts} JOIN wh_product USING (product_id) JOIN wh_region USING (region_id)
)
GROUP BY dimension, member
