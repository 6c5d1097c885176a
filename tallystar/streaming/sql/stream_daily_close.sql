SELECT sale_date, count(*) FILTER (delay_days <= 3) AS on_time_transactions,
       count(*) FILTER (delay_days > 3) AS late_transactions,
       coalesce(sum(net_revenue) FILTER (delay_days <= 3), 0)::DECIMAL(24, 2) AS on_time_revenue,
       coalesce(sum(net_revenue) FILTER (delay_days > 3), 0)::DECIMAL(24, 2) AS late_revenue,
       max(delay_days)::INTEGER AS max_delay_days
FROM {delivered_facts}
GROUP BY sale_date
