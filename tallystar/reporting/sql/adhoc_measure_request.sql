WITH quarterly AS (
    SELECT * FROM {period_facts} JOIN wh_customer USING (customer_id) JOIN wh_product USING (product_id)
    WHERE grain = 'quarter'
), others AS (
    SELECT segment, category, period, sum(gross_revenue)::DECIMAL(24, 2) AS gross_revenue,
           sum(total_cost)::DECIMAL(24, 2) AS total_cost, sum(net_quantity)::BIGINT AS units,
           count(DISTINCT customer_id) AS active_customers, avg(discount_pct) AS avg_discount
    FROM quarterly WHERE is_current GROUP BY ALL
), prior_month AS (
    SELECT segment, category, period, sum(net_revenue)::DECIMAL(24, 2) AS revenue_prior_month
    FROM quarterly WHERE months_back = 1 GROUP BY ALL
), to_date AS (
    SELECT segment, category, shown.year || '-' || shown.quarter AS period, sum(net_revenue)::DECIMAL(24, 2) AS revenue_ytd
    FROM quarterly
    JOIN (SELECT DISTINCT year, quarter FROM wh_date) AS shown
      ON is_current AND quarterly.year = shown.year AND quarterly.quarter <= shown.quarter
    GROUP BY ALL
)
SELECT segment, category, 'quarter' AS grain, period, revenue, gross_revenue, gross_profit, total_cost, units,
       transactions, active_customers, revenue / transactions AS avg_ticket, margin, avg_discount,
       revenue / active_customers AS revenue_per_customer, revenue_ytd, revenue_prior_year, revenue_yoy,
       revenue_prior_month, (coalesce(revenue, 0) - revenue_prior_month) / nullif(revenue_prior_month, 0) AS revenue_mom,
       profit_prior_year, profit_yoy, margin_prior_year, margin_yoy, transactions_prior_year, transactions_yoy,
       revenue_label, profit_label, margin_label, transactions_label
FROM {captions(segment_category_quarters)}
FULL JOIN others USING (segment, category, period)
FULL JOIN prior_month USING (segment, category, period)
FULL JOIN to_date USING (segment, category, period)
