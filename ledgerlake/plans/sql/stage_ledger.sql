-- Staging view over Bronze: typed month, NCC recoding, renamed columns.
SELECT
  CASE WHEN regexp_full_match(raw_month, '[0-9]{4}(0[1-9]|1[0-2])') AND NOT starts_with(raw_month, '0000')
       THEN strptime(raw_month, '%Y%m')::DATE END AS month,
  raw_month AS _raw_month,
  CASE WHEN raw_entity_org = raw_profit_center THEN 'NCC' ELSE raw_entity_org END AS cost_center,
  raw_profit_center AS profit_center,
  raw_business_area AS business_area,
  raw_company AS company,
  raw_account AS account,
  raw_period_type AS period_type,
  raw_phase AS phase,
  raw_audit_tracking AS audit_code,
  raw_value AS amount,
  _ingested_at,
  _source_file
FROM ledger_bronze
