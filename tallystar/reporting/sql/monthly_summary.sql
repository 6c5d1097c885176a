-- Quotients are taken in whole numbers, here and in the other reports, as DuckDB divides decimals as floats.
SELECT year, month_number, month_name, year_month, sum(net_revenue)::DECIMAL(24, 2) AS revenue,
       sum(gross_profit)::DECIMAL(24, 2) AS gross_profit,
       if(revenue = 0, 0, ((sum(gross_profit) * 10000000)::HUGEINT // (revenue * 100)::HUGEINT)::BIGINT * 0.001)
           ::DECIMAL(24, 2) AS margin_pct,
       sum(net_quantity)::BIGINT AS units, count(DISTINCT sale_id) AS transactions,
       count(DISTINCT customer_id) AS active_customers
FROM {input}
GROUP BY year, month_number, month_name, year_month
