WITH visits AS (SELECT DISTINCT segment, customer_id, date AS visit FROM {dated_facts} JOIN wh_customer USING (customer_id)),
days AS (SELECT segment, unnest((SELECT list(date) FROM wh_date)) AS date FROM (SELECT DISTINCT segment FROM visits))
SELECT days.segment, date, count(DISTINCT customer_id) FILTER (visit = date) AS active_day,
       count(DISTINCT customer_id) FILTER (visit > date - 30) AS active_30d,
       count(DISTINCT customer_id) FILTER (year(visit) = year(date)) AS active_ytd
FROM days LEFT JOIN visits ON visits.segment = days.segment AND visit BETWEEN date - 366 AND date
GROUP BY ALL
