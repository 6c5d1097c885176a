SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS row_no,
       v[1] AS sale_id, v[2] AS sale_date, v[3] AS customer_id, v[4] AS customer_name, v[5] AS customer_segment,
       v[6] AS city, v[7] AS state, v[8] AS region, v[9] AS region_id, v[10] AS product_id, v[11] AS product_name,
       v[12] AS category, v[13] AS subcategory, v[14] AS unit_price, v[15] AS quantity, v[16] AS discount_pct,
       v[17] AS unit_cost, v[18] AS seller_id, v[19] AS seller_name, v[20] AS seller_team, v[21] AS channel,
       v[22] AS order_status
FROM (
    SELECT file_name, line_no,
           [if(list_contains(['', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN',
                              'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'], field), NULL, field)
            FOR field IN [fields[list_position(header, name)] FOR name IN required]] AS v
    FROM {csv_fields}, {required_names}
    WHERE NOT is_header AND len(fields) <= len(header)
)
