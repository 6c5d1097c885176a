SELECT year, revenue,
       ((((revenue - previous) * 10000000)::HUGEINT // nullif(previous * 100, 0)::HUGEINT)::BIGINT * 0.001)
           ::DECIMAL(24, 2) AS yoy_growth_pct
FROM (
    SELECT year, sum(net_revenue)::DECIMAL(24, 2) AS revenue, lag(revenue) OVER (ORDER BY year) AS previous
    FROM {dated_facts}
    GROUP BY year
)
ORDER BY year
