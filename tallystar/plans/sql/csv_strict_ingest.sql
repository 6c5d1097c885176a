WITH failures AS (
    SELECT file_name, 'missing_column' AS failed_check, split_part(missing_columns, ',', 1) AS failed_column
    FROM {check_required_columns} WHERE NOT passed
    UNION ALL SELECT file_name, 'surplus_fields', NULL FROM {csv_fields} WHERE len(fields) > len(header)
    UNION ALL SELECT run, fault[1], fault[2]
    FROM {row_outcomes(branch_rows)}, unnest(faults) AS f(fault) WHERE outcome <> 'duplicate'
), first_failures AS (
    SELECT * FROM failures
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY
        list_position(['missing_column', 'surplus_fields', 'null_key', 'bad_date', 'bad_integer', 'bad_number'],
                      failed_check),
        list_position(['sale_id', 'customer_id', 'region_id', 'product_id', 'quantity', 'seller_id',
                       'unit_price', 'discount_pct', 'unit_cost'], failed_column)) = 1
)
SELECT file_name, failed_check, failed_column, if(failed_check IS NULL, count(run), NULL) AS fact_rows,
       if(failed_check IS NULL, sum(net_revenue), NULL)::DECIMAL(24, 2) AS revenue
FROM (SELECT DISTINCT file_name FROM raw_csv_lines)
LEFT JOIN first_failures USING (file_name)
LEFT JOIN {line_amounts(branch_sales)} ON run = file_name
GROUP BY file_name, failed_check, failed_column
