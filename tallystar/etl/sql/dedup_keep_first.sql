SELECT * FROM raw_extract
WHERE sale_id IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY sale_id)
