WITH cohorts AS (
    SELECT customer_id, min(date) AS first_day, min(year_month) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM {dated_facts}
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', first_day, date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(net_revenue)::DECIMAL(24, 2) AS revenue
FROM {dated_facts} JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
