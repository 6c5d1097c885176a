-- The comparison with its four captions. Each change is held as an exact fraction of two whole numbers.
WITH cents AS (
    SELECT *, coalesce(revenue * 100, 0)::HUGEINT AS r1, coalesce(revenue_prior_year * 100, 0)::HUGEINT AS r0,
           coalesce(gross_profit * 100, 0)::HUGEINT AS p1, coalesce(profit_prior_year * 100, 0)::HUGEINT AS p0
    FROM {comparison(input)}
), worded AS (
    SELECT *, [
        if(sign(f[1]) * sign(f[2]) >= 0, '▲ ', '▼ ')
        || replace((((20000 * abs(f[1]) + abs(f[2])) // nullif(2 * abs(f[2]), 0))::BIGINT * 0.01)::VARCHAR, '.', ',')
        FOR f IN [
            [r1 - r0, r0],
            [p1 - p0, p0],
            CASE WHEN r0 = 0 THEN [p1, r1] WHEN r1 = 0 THEN [-p0, r0] ELSE [p1 * r0 - p0 * r1, r1 * r0] END,
            [coalesce(transactions, 0) - transactions_prior_year, transactions_prior_year]]] AS changes
    FROM cents
)
SELECT *, changes[1] || '% vs. ano anterior' AS revenue_label, changes[2] || '% vs. ano anterior' AS profit_label,
       changes[3] || ' p.p. vs. ano anterior' AS margin_label, changes[4] || '% vs. ano anterior' AS transactions_label
FROM worded
