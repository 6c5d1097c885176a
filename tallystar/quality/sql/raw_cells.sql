SELECT * FROM raw_extract UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
