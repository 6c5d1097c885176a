SELECT channel, sum(net_revenue)::DECIMAL(24, 2) AS revenue, sum(gross_profit)::DECIMAL(24, 2) AS gross_profit,
       (((sum(gross_profit) * 10000000)::HUGEINT // nullif(revenue * 100, 0)::HUGEINT)::BIGINT * 0.001)
           ::DECIMAL(24, 2) AS margin_pct
FROM wh_fact
GROUP BY channel
ORDER BY revenue DESC, channel
