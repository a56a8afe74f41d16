-- Rows of five Gold tables with their place in the order each table is served in.
WITH summary AS (
  SELECT month, company, business_area, phase, sum(amount) AS total FROM silver_snapshot GROUP BY ALL
), monthly AS (
  SELECT month, company, business_area, sum(amount) AS total FROM silver_snapshot GROUP BY ALL
), breakdown AS (
  SELECT month, company, profit_center, sum(amount) AS total FROM silver_snapshot GROUP BY ALL
), pairs AS (
  SELECT account, company, sum(amount) AS total, sum(abs(amount)) AS total_abs FROM silver_snapshot GROUP BY ALL
), top AS (
  SELECT *, rank() OVER (ORDER BY total_abs DESC) AS place FROM pairs QUALIFY place <= 20
), fence AS (
  SELECT avg(abs(amount)) + 10 * stddev_samp(abs(amount)) AS f FROM silver_snapshot WHERE isfinite(amount)
)
SELECT 'budget_summary' AS table_name, rank() OVER (ORDER BY month, company)::BIGINT AS position,
       month, company, business_area, phase, NULL::VARCHAR AS profit_center, NULL::VARCHAR AS cost_center, NULL::VARCHAR AS account, total
FROM summary
UNION ALL
SELECT 'month_over_month', rank() OVER (ORDER BY month, company), month, company, business_area, NULL, NULL, NULL, NULL, total
FROM monthly
UNION ALL
SELECT 'profit_center_breakdown', rank() OVER (ORDER BY month, company, profit_center), month, company, NULL, NULL, profit_center, NULL, NULL, total
FROM breakdown
UNION ALL
SELECT 'top_accounts', place, NULL, company, NULL, NULL, NULL, NULL, account, total FROM top
UNION ALL
SELECT 'silver_anomalies', rank() OVER (ORDER BY abs(amount) DESC), month, company, NULL, NULL, profit_center, cost_center, account, amount
FROM silver_snapshot, fence WHERE abs(amount) > fence.f
