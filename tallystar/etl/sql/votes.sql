-- Votes per dimension member, attribute and value, with the value's place in that election.
SELECT dimension, member_id, attribute, value, count(*) AS votes,
       row_number() OVER (PARTITION BY dimension, member_id, attribute ORDER BY value IS NULL, count(*) DESC, value)
           AS place
FROM (
    SELECT dimension, member_id, attribute, nullif(given, '') AS value
    FROM {input}, LATERAL (VALUES
        ('customer', customer_id, 'customer_name', customer_name),
        ('customer', customer_id, 'segment', customer_segment),
        ('customer', customer_id, 'city', city),
        ('customer', customer_id, 'state', state),
        ('product', product_id, 'product_name', product_name),
        ('product', product_id, 'category', category),
        ('product', product_id, 'subcategory', subcategory),
        ('seller', seller_id, 'seller_name', seller_name),
        ('seller', seller_id, 'seller_team', seller_team),
        ('region', region_id, 'region', region),
        ('region', region_id, 'state', state)) AS ballot(dimension, member_id, attribute, given)
)
GROUP BY dimension, member_id, attribute, value
