-- Monthly totals per company and business area against the previous month present.
WITH totals AS (
  SELECT month, company, business_area, sum(amount) AS total
  FROM silver_snapshot GROUP BY ALL
), lagged AS (
  SELECT *, lag(total) OVER (PARTITION BY company, business_area ORDER BY month) AS previous_total
  FROM totals
)
SELECT month, company, business_area, total, previous_total,
       total - previous_total AS variance,
       (total - previous_total) / nullif(abs(previous_total), 0) AS variance_ratio
FROM lagged
