SELECT view_name, row_count, revenue::DECIMAL(24, 2) AS revenue, gross_profit::DECIMAL(24, 2) AS gross_profit
FROM (
    SELECT 'vw_sales_monthly', count(*), sum(revenue), sum(gross_profit) FROM {vw_sales_monthly}
    UNION ALL SELECT 'vw_sales_by_region', count(*), sum(revenue), sum(gross_profit) FROM {vw_sales_by_region}
    UNION ALL SELECT 'vw_sales_by_category', count(*), sum(revenue), sum(gross_profit) FROM {vw_sales_by_category}
    UNION ALL SELECT 'vw_customer_metrics', count(*), sum(lifetime_revenue), sum(lifetime_profit)
    FROM {vw_customer_metrics}
) AS totals(view_name, row_count, revenue, gross_profit)
