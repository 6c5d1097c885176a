-- The extract followed by the deliveries.
SELECT * REPLACE ([0, line_no] AS line_no) FROM {extract_rows}
UNION ALL BY NAME
SELECT * REPLACE ([1, line_no] AS line_no) FROM {delivered_rows}
