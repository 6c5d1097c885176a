-- Every input row, typed and cleaned, with its untouched content in source and a list of all its faults.
WITH stripped AS (
    SELECT run, received_at, line_no, sale_id, r AS source,
           regexp_replace(COLUMNS(* EXCLUDE (run, received_at, line_no, sale_id)),
                          '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
    FROM {input} AS r
), numerals AS (
    SELECT * EXCLUDE (customer_id, region_id, product_id, quantity, seller_id, unit_price, discount_pct, unit_cost),
           regexp_extract(COLUMNS('^(customer_id|region_id|product_id|quantity|seller_id|unit_.*|discount_pct)$'),
                          '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
    FROM stripped
), typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             THEN try_cast(sale_date[:10] AS DATE) END AS sale_date,
        try_cast(trunc(try_cast(customer_id AS DECIMAL(38, 19))) AS BIGINT) AS customer_id,
        try_cast(trunc(try_cast(region_id AS DECIMAL(38, 19))) AS BIGINT) AS region_id,
        try_cast(trunc(try_cast(product_id AS DECIMAL(38, 19))) AS BIGINT) AS product_id,
        try_cast(trunc(try_cast(quantity AS DECIMAL(38, 19))) AS BIGINT) AS quantity,
        try_cast(trunc(try_cast(seller_id AS DECIMAL(38, 19))) AS BIGINT) AS seller_id,
        try_cast(unit_price AS DECIMAL(12, 2)) AS unit_price,
        try_cast(discount_pct AS DECIMAL(8, 4)) AS discount_pct,
        try_cast(unit_cost AS DECIMAL(12, 2)) AS unit_cost,
        upper(state) AS state,
        array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN regexp_extract_all(region, '\pL+|\PL+')], '')
            AS region,
        coalesce(nullif(customer_segment, ''), 'Unknown') AS customer_segment)
    FROM numerals
)
SELECT *, list_filter([
    if(source.sale_id IS NULL, ['null_key', 'sale_id', NULL], NULL),
    if(source.customer_id IS NULL, ['null_key', 'customer_id', NULL], NULL),
    if(source.product_id IS NULL, ['null_key', 'product_id', NULL], NULL),
    if(source.seller_id IS NULL, ['null_key', 'seller_id', NULL], NULL),
    if(sale_date IS NULL, ['bad_date', 'sale_date', source.sale_date], NULL),
    if(customer_id IS NULL, ['bad_integer', 'customer_id', source.customer_id], NULL),
    if(region_id IS NULL, ['bad_integer', 'region_id', source.region_id], NULL),
    if(product_id IS NULL, ['bad_integer', 'product_id', source.product_id], NULL),
    if(quantity IS NULL, ['bad_integer', 'quantity', source.quantity], NULL),
    if(seller_id IS NULL, ['bad_integer', 'seller_id', source.seller_id], NULL),
    if(unit_price IS NULL AND source.unit_price NOT NULL, ['bad_number', 'unit_price', source.unit_price], NULL),
    if(discount_pct IS NULL AND source.discount_pct NOT NULL, ['bad_number', 'discount_pct', source.discount_pct], NULL),
    if(unit_cost IS NULL AND source.unit_cost NOT NULL, ['bad_number', 'unit_cost', source.unit_cost], NULL)
], lambda fault: fault NOT NULL) AS faults
FROM typed
