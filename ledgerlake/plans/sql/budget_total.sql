-- Grand total and entry count of Silver.
SELECT sum(amount) AS total, count(*)::BIGINT AS row_count FROM silver_snapshot
