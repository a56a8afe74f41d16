-- The three ten-sigma fences of a run.
WITH staged AS (
  SELECT
    CASE WHEN regexp_full_match(raw_month, '[0-9]{4}(0[1-9]|1[0-2])') AND NOT starts_with(raw_month, '0000')
         THEN strptime(raw_month, '%Y%m')::DATE END AS month,
    raw_month AS _raw_month,
    CASE WHEN raw_entity_org = raw_profit_center THEN 'NCC' ELSE raw_entity_org END AS cost_center,
    raw_profit_center AS profit_center, raw_business_area AS business_area,
    raw_company AS company, raw_account AS account, raw_period_type AS period_type,
    raw_phase AS phase, raw_audit_tracking AS audit_code, raw_value AS amount,
    _ingested_at, _source_file
  FROM ledger_bronze
),
scopes AS (
  SELECT 'silver_candidates' AS scope, amount FROM staged WHERE month IS NOT NULL AND cost_center IS NOT NULL AND profit_center IS NOT NULL AND business_area IS NOT NULL AND company IS NOT NULL AND account IS NOT NULL AND phase IS NOT NULL AND audit_code IS NOT NULL
  UNION ALL SELECT 'all_staged', amount FROM staged
  UNION ALL SELECT 'silver', amount FROM silver_snapshot
), names AS (SELECT * FROM (VALUES ('silver_candidates'), ('all_staged'), ('silver')) v(scope))
SELECT names.scope, count(s.amount)::BIGINT AS n, avg(abs(s.amount)) AS mean_abs,
       stddev_samp(abs(s.amount)) AS stddev_abs,
       avg(abs(s.amount)) + 10 * stddev_samp(abs(s.amount)) AS fence
FROM names LEFT JOIN scopes s ON s.scope = names.scope AND isfinite(s.amount)
GROUP BY names.scope
