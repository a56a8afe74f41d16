-- Lines, total and NCC share per month, company and profit center.
SELECT month, company, profit_center, count(*)::BIGINT AS row_count, sum(amount) AS total,
       count(*) FILTER (WHERE cost_center = 'NCC')::BIGINT AS ncc_count,
       ((count(*) FILTER (WHERE cost_center = 'NCC') * 2000 + count(*)) // (2 * count(*))) / 10.0 AS ncc_pct
FROM silver_snapshot GROUP BY ALL
