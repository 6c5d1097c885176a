-- The facts of the extract, listed for their own year and for the year that is compared with their dates.
WITH years AS (SELECT year, min(date) AS lo, max(date) AS hi FROM {build_dim_date} GROUP BY year), spans AS (
    SELECT year, true AS is_current, lo, hi FROM years
    UNION ALL
    SELECT year, false, lo - INTERVAL 1 YEAR, if(hi = last_day(hi), last_day(hi - INTERVAL 1 YEAR), hi - INTERVAL 1 YEAR)
    FROM years
)
SELECT struct_pack(year) AS cell, is_current, sale_id, net_revenue, gross_profit
FROM spans LEFT JOIN {line_amounts(extract_sales)} ON sale_date BETWEEN lo AND hi
