-- The scanned files in the shape that the cleaning statements take, each file a run of its own.
SELECT file_name AS run, NULL::TIMESTAMP AS received_at, row_no AS line_no, * EXCLUDE (file_name, row_no)
FROM {scan_raw_csv}
