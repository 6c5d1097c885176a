WITH daily AS (
    SELECT state, date, sum(net_revenue)::DECIMAL(24, 2) AS total
    FROM {dated_facts} JOIN wh_region USING (region_id)
    GROUP BY ALL
)
SELECT s.state, d.date, today.total AS revenue,
       (sum(today.total) OVER (PARTITION BY s.state, d.year ORDER BY d.date))::DECIMAL(24, 2) AS revenue_ytd,
       last_month.total AS revenue_prior_month, last_year.total AS revenue_prior_year,
       (coalesce(revenue, 0) - revenue_prior_month) / nullif(revenue_prior_month, 0) AS revenue_mom,
       (coalesce(revenue, 0) - revenue_prior_year) / nullif(revenue_prior_year, 0) AS revenue_yoy
FROM (SELECT DISTINCT state, unnest((SELECT list(date) FROM wh_date)) AS date FROM (SELECT DISTINCT state FROM daily)) AS s
JOIN wh_date AS d USING (date)
LEFT JOIN daily AS today ON today.state = s.state AND today.date = d.date
LEFT JOIN daily AS last_month ON last_month.state = s.state AND last_month.date = d.date - INTERVAL 1 MONTH
LEFT JOIN daily AS last_year ON last_year.state = s.state AND last_year.date = d.date - INTERVAL 12 MONTH
