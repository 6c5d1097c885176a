SELECT new.*, (new.revenue - coalesce(old.revenue, 0))::DECIMAL(24, 2) AS revenue_change
FROM {monthly_summary(merged_facts)} AS new
LEFT JOIN {vw_sales_monthly} AS old USING (year_month)
