SELECT product_id, shown.year_month, (sum(net_revenue) FILTER (f.year_month = shown.year_month))::DECIMAL(24, 2) AS revenue,
       sum(net_revenue)::DECIMAL(24, 2) AS revenue_ytd
FROM {dated_facts} AS f
JOIN (SELECT DISTINCT year, year_month FROM wh_date) AS shown ON f.year = shown.year AND f.year_month <= shown.year_month
GROUP BY product_id, shown.year_month
