-- Every non-empty line split into fields, with the fields of its file's first such line.
SELECT *, first(fields) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header
FROM (
    SELECT file_name, line_no,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM raw_csv_lines
    WHERE line_text <> ''
)
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
