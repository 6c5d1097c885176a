SELECT strftime(d, '%Y%m%d')::BIGINT AS date_id, d::DATE AS date, year(d)::SMALLINT AS year,
       'Q' || quarter(d) AS quarter, month(d)::SMALLINT AS month_number, monthname(d) AS month_name,
       strftime(d, '%Y-%m') AS year_month, day(d)::SMALLINT AS day, isodow(d)::SMALLINT AS weekday_number,
       dayname(d) AS weekday_name, isodow(d) > 5 AS is_weekend
FROM (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS d FROM {extract_sales})
