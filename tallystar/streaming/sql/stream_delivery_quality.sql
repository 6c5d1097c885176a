SELECT delivery_id, min(received_at) AS received_at, count(*) AS row_count,
       count(*) FILTER ('null_key' IN reasons) AS null_key_rows,
       count(*) FILTER ('bad_date' IN reasons) AS bad_date_rows,
       count(*) FILTER ('bad_integer' IN reasons) AS bad_integer_rows,
       count(*) FILTER ('bad_number' IN reasons) AS bad_number_rows,
       count(*) FILTER (len(reasons) = 0) AS good_rows
FROM (SELECT line_no AS arrival_no, received_at, [fault[1] FOR fault IN faults] AS reasons FROM {typed_rows(delivered_rows)})
JOIN (SELECT DISTINCT arrival_no, delivery_id FROM raw_deliveries) USING (arrival_no)
GROUP BY delivery_id
