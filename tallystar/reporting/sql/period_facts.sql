-- Every fact once for each period that it belongs to, and for each period that is compared with its date.
WITH periods AS (
    SELECT grain, period, min(date) AS lo, max(date) AS hi
    FROM wh_date, LATERAL (VALUES ('month', year_month), ('quarter', year || '-' || quarter), ('year', year::VARCHAR))
        AS p(grain, period)
    GROUP BY ALL
), spans AS (
    SELECT grain, period, months_back, months_back = 0 AS is_current, lo - to_months(months_back) AS first_day,
           if(hi = last_day(hi), last_day(hi - to_months(months_back)), hi - to_months(months_back)) AS final_day
    FROM periods, unnest([0, 1, 12]) AS m(months_back)
)
SELECT * FROM spans JOIN {dated_facts} ON date BETWEEN first_day AND final_day
