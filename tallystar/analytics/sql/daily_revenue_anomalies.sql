WITH totals AS (
    SELECT region, date, sum(net_revenue) AS total FROM {dated_facts} JOIN wh_region USING (region_id) GROUP BY ALL
), daily AS (
    SELECT region, date, coalesce(total, 0)::DECIMAL(24, 2) AS revenue
    FROM (SELECT region, unnest((SELECT list(date) FROM wh_date)) AS date FROM (SELECT DISTINCT region FROM totals))
    LEFT JOIN totals USING (region, date)
), histories AS (
    SELECT today.region, today.date, today.revenue, past.revenue AS earlier,
           median(past.revenue::DECIMAL(26, 4)) OVER (PARTITION BY today.region, today.date) AS baseline
    FROM (SELECT *, unnest([7, 14, 21, 28, 35, 42, 49, 56]) AS days_back FROM daily) AS today
    JOIN daily AS past ON past.region = today.region AND past.date = today.date - days_back
)
SELECT region, date, revenue, baseline, median(abs(earlier - baseline))::DECIMAL(26, 4) AS spread,
       spread > 0 AND abs(revenue - baseline) > 5 * spread AS is_anomaly
FROM histories
GROUP BY region, date, revenue, baseline
HAVING count(*) = 8
