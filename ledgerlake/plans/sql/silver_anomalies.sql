-- Silver rows beyond a ten-sigma fence over Silver's own finite amounts.
WITH fence AS (
  SELECT avg(abs(amount)) + 10 * stddev_samp(abs(amount)) AS f
  FROM silver_snapshot WHERE isfinite(amount)
)
SELECT month, company, cost_center, profit_center, account, amount, _source_file
FROM silver_snapshot, fence
WHERE abs(amount) > fence.f
