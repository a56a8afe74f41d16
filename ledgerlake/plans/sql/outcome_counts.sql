-- Bronze rows and amounts per fate and rejection.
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
numbered AS (SELECT *, row_number() OVER () AS rid FROM staged),
rfence AS (SELECT avg(abs(amount)) + 10 * stddev_samp(abs(amount)) AS f FROM staged WHERE isfinite(amount)),
cand AS (SELECT * FROM numbered WHERE month IS NOT NULL AND cost_center IS NOT NULL AND profit_center IS NOT NULL AND business_area IS NOT NULL AND company IS NOT NULL AND account IS NOT NULL AND phase IS NOT NULL AND audit_code IS NOT NULL),
sfence AS (SELECT avg(abs(amount)) + 10 * stddev_samp(abs(amount)) AS f FROM cand WHERE isfinite(amount)),
winners AS (
  SELECT rid FROM cand, sfence WHERE isfinite(amount) AND abs(amount) <= sfence.f
  QUALIFY row_number() OVER (PARTITION BY month, cost_center, profit_center, business_area, company, account, phase, audit_code ORDER BY _ingested_at DESC, _source_file DESC NULLS LAST, amount DESC NULLS LAST, period_type DESC NULLS LAST) = 1
),
outcomes AS (
  SELECT n.*,
    CASE WHEN NOT (month IS NOT NULL AND cost_center IS NOT NULL AND profit_center IS NOT NULL AND business_area IS NOT NULL AND company IS NOT NULL AND account IS NOT NULL AND phase IS NOT NULL AND audit_code IS NOT NULL) THEN 'incomplete_key'
         WHEN amount IS NULL THEN 'no_amount'
         WHEN NOT isfinite(amount) THEN 'non_finite'
         WHEN NOT (abs(amount) <= coalesce(sfence.f, 'NaN'::DOUBLE)) OR sfence.f IS NULL THEN 'outlier'
         WHEN w.rid IS NOT NULL THEN 'kept' ELSE 'superseded' END AS outcome,
    concat_ws(', ', CASE WHEN month IS NULL THEN 'invalid_month' END, CASE WHEN cost_center IS NULL THEN 'missing_cost_center' END, CASE WHEN profit_center IS NULL THEN 'missing_profit_center' END, CASE WHEN business_area IS NULL THEN 'missing_business_area' END, CASE WHEN company IS NULL THEN 'missing_company' END, CASE WHEN account IS NULL THEN 'missing_account' END, CASE WHEN phase IS NULL THEN 'missing_phase' END, CASE WHEN audit_code IS NULL THEN 'missing_audit_code' END, CASE WHEN amount IS NOT NULL AND NOT isfinite(amount) THEN 'non_finite' END, CASE WHEN isfinite(amount) AND abs(amount) > rfence.f THEN 'outlier' END) <> '' AS rejected
  FROM numbered n CROSS JOIN sfence CROSS JOIN rfence LEFT JOIN winners w ON w.rid = n.rid
)
SELECT outcome, rejected, count(*)::BIGINT AS rows, sum(amount) FILTER (WHERE isfinite(amount)) AS amount_sum
FROM outcomes GROUP BY outcome, rejected
