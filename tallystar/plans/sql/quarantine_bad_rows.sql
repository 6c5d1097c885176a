SELECT line_no, sale_id, faults[1][1] AS reason, faults[1][2] AS column_name, faults[1][3] AS raw_value
FROM {row_outcomes(extract_rows)}
WHERE outcome IN ('null_key', 'bad_value')
