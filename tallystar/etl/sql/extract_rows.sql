-- The extract in the shape that the cleaning statements take: rows of one run, in line order.
SELECT '' AS run, NULL::TIMESTAMP AS received_at, * FROM raw_extract
