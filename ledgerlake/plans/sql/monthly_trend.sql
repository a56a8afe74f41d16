-- Total and entry count per month.
SELECT month, sum(amount) AS total, count(*)::BIGINT AS row_count
FROM silver_snapshot GROUP BY month
