SELECT outcome, count(line_no) AS row_count, coalesce(sum(net_revenue), 0)::DECIMAL(24, 2) AS revenue
FROM unnest(['bad_column', 'orphan', 'duplicate', 'loaded']) AS o(outcome)
LEFT JOIN {load_outcomes} USING (outcome)
GROUP BY outcome
