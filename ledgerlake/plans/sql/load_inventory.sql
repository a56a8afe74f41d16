-- Rows, complete keys and bad amounts per load and source file.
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
)
SELECT _ingested_at, _source_file, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE month IS NOT NULL AND cost_center IS NOT NULL AND profit_center IS NOT NULL AND business_area IS NOT NULL AND company IS NOT NULL AND account IS NOT NULL AND phase IS NOT NULL AND audit_code IS NOT NULL)::BIGINT AS complete_key_rows,
       count(*) FILTER (WHERE amount IS NULL)::BIGINT AS null_amounts,
       count(*) FILTER (WHERE amount IS NOT NULL AND NOT isfinite(amount))::BIGINT AS non_finite_amounts,
       sum(amount) FILTER (WHERE isfinite(amount)) AS amount_sum
FROM staged GROUP BY _ingested_at, _source_file
