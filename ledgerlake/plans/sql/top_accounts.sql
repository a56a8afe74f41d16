-- Account and company pairs ranked by total magnitude; rank 20 or better, ties kept.
WITH pairs AS (
  SELECT account, company, sum(amount) AS total, sum(abs(amount)) AS total_abs,
         count(*)::BIGINT AS row_count
  FROM silver_snapshot GROUP BY ALL
)
SELECT account, company, total, total_abs, row_count,
       rank() OVER (ORDER BY total_abs DESC)::BIGINT AS rank
FROM pairs
QUALIFY rank <= 20
