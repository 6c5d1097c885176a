-- The true counts that the customer sketches estimate.
SELECT state, grain, period, count(*) AS transactions, count(DISTINCT customer_id) AS active_customers
FROM (
    SELECT state, customer_id, unnest(['month', 'quarter', 'year', 'all']) AS grain,
           unnest([year_month, year || '-' || quarter, year::VARCHAR, 'all']) AS period
    FROM {dated_facts} JOIN wh_region USING (region_id)
)
GROUP BY ALL
