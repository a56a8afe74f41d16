-- Fifteen companies with the largest signed total, ties by company code.
SELECT company, total, row_count,
       row_number() OVER (ORDER BY total DESC, company ASC)::BIGINT AS rank
FROM (SELECT company, sum(amount) AS total, count(*)::BIGINT AS row_count
      FROM silver_snapshot GROUP BY company)
QUALIFY rank <= 15
