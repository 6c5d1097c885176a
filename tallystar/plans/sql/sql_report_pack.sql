SELECT 'executive_kpis' AS report, 1::BIGINT AS position, NULL::VARCHAR AS label, revenue FROM {executive_kpis}
UNION ALL SELECT 'monthly_trend', row_number() OVER (ORDER BY year, month_number), year_month, revenue
FROM {vw_sales_monthly}
UNION ALL SELECT 'top_products', row_number() OVER (ORDER BY revenue DESC, product_name, category), product_name, revenue
FROM {top_products}
UNION ALL SELECT 'seller_ranking', row_number() OVER (ORDER BY revenue DESC, seller_name, seller_team), seller_name, revenue
FROM {seller_ranking}
UNION ALL SELECT 'yearly_growth', row_number() OVER (ORDER BY year), year::VARCHAR, revenue FROM {yearly_growth}
UNION ALL SELECT 'channel_margin', row_number() OVER (ORDER BY revenue DESC, channel), channel, revenue
FROM {channel_margin}
