-- Budget per node and month: the group, companies, business areas and profit centers.
WITH nodes AS (
  SELECT 0 AS level, NULL::VARCHAR AS company, NULL::VARCHAR AS business_area, NULL::VARCHAR AS profit_center, month, amount FROM silver_snapshot
  UNION ALL SELECT 1, company, NULL, NULL, month, amount FROM silver_snapshot
  UNION ALL SELECT 2, company, business_area, NULL, month, amount FROM silver_snapshot
  UNION ALL SELECT 3, company, business_area, profit_center, month, amount FROM silver_snapshot
), months AS (
  SELECT level, company, business_area, profit_center, month, count(*)::BIGINT AS row_count, sum(amount) AS total
  FROM nodes GROUP BY ALL
)
SELECT level, company, business_area, profit_center, month, row_count, total,
       (SELECT sum(total) FROM months e WHERE e.level = m.level AND e.company IS NOT DISTINCT FROM m.company
          AND e.business_area IS NOT DISTINCT FROM m.business_area AND e.profit_center IS NOT DISTINCT FROM m.profit_center
          AND year(e.month) = year(m.month) AND e.month <= m.month) AS year_to_date,
       (SELECT sum(total) FROM months e WHERE e.level = m.level AND e.company IS NOT DISTINCT FROM m.company
          AND e.business_area IS NOT DISTINCT FROM m.business_area AND e.profit_center IS NOT DISTINCT FROM m.profit_center
          AND year(e.month) = year(m.month)) AS year_total
FROM months m
