SELECT sale_id, count(*) AS copies, count(DISTINCT content) AS versions,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       first(status ORDER BY line_no) AS first_status, last(status ORDER BY line_no) AS last_status
FROM (
    SELECT sale_id, line_no, list_value(*COLUMNS(* EXCLUDE (line_no))) AS content,
           lower(regexp_replace(order_status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS status
    FROM raw_extract
    WHERE sale_id IS NOT NULL
)
GROUP BY sale_id
HAVING count(*) > 1
