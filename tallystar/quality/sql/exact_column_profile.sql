-- The raw column profile with exact distinct counts, for bounding the error of the estimate.
SELECT column_name, count(*) - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, '[\pZ\t-\r\x85]*')) AS blank_count,
       count(*) FILTER (regexp_matches(value, '^[\pZ\t-\r\x85]|[\pZ\t-\r\x85]$|^$')) - blank_count AS padded_count,
       max(length(value)) AS max_length, count(DISTINCT value) AS distinct_values
FROM {raw_cells}
GROUP BY column_name
