-- What becomes of every input row.
SELECT *, CASE
    WHEN keyless THEN 'null_key'
    WHEN row_number() OVER (PARTITION BY run, sale_id, keyless ORDER BY line_no) > 1 THEN 'duplicate'
    WHEN len(faults) > 0 THEN 'bad_value'
    WHEN order_status IS NULL THEN 'no_status'
    WHEN lower(order_status) = 'cancelado' THEN 'cancelled'
    WHEN lower(order_status) = 'devolvido' THEN 'returned'
    ELSE 'sold' END AS outcome
FROM (SELECT *, faults[1][1] IS NOT DISTINCT FROM 'null_key' AS keyless FROM {typed_rows(input)})
