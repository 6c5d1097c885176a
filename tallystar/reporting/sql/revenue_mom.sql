SELECT seller_id, period AS year_month, (sum(net_revenue) FILTER (is_current))::DECIMAL(24, 2) AS revenue,
       (sum(net_revenue) FILTER (NOT is_current))::DECIMAL(24, 2) AS revenue_prior_month,
       (coalesce(revenue, 0) - revenue_prior_month) / nullif(revenue_prior_month, 0) AS revenue_mom
FROM {period_facts}
WHERE grain = 'month' AND months_back <> 12
GROUP BY seller_id, period
