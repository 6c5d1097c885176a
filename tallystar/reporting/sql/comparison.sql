-- Current against prior totals for each cell of the input, whose rows are facts marked with is_current.
SELECT cell.*, * EXCLUDE (cell),
       gross_profit / nullif(revenue, 0) AS margin,
       profit_prior_year / nullif(revenue_prior_year, 0) AS margin_prior_year,
       (coalesce(revenue, 0) - revenue_prior_year) / nullif(revenue_prior_year, 0) AS revenue_yoy,
       (coalesce(gross_profit, 0) - profit_prior_year) / nullif(profit_prior_year, 0) AS profit_yoy,
       if(coalesce(margin, margin_prior_year) IS NULL, NULL, coalesce(margin, 0) - coalesce(margin_prior_year, 0))
           AS margin_yoy,
       (coalesce(transactions, 0) - transactions_prior_year) / transactions_prior_year AS transactions_yoy
FROM (
    SELECT cell, (sum(net_revenue) FILTER (is_current))::DECIMAL(24, 2) AS revenue,
           (sum(net_revenue) FILTER (NOT is_current))::DECIMAL(24, 2) AS revenue_prior_year,
           (sum(gross_profit) FILTER (is_current))::DECIMAL(24, 2) AS gross_profit,
           (sum(gross_profit) FILTER (NOT is_current))::DECIMAL(24, 2) AS profit_prior_year,
           nullif(count(DISTINCT sale_id) FILTER (is_current), 0) AS transactions,
           nullif(count(DISTINCT sale_id) FILTER (NOT is_current), 0) AS transactions_prior_year
    FROM {input}
    GROUP BY cell
)
