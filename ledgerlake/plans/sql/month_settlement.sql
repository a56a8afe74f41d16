-- Per budget month: loads, last change, and new, revised and restated keys.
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
versions AS (
  SELECT month, cost_center, profit_center, business_area, company, account, phase, audit_code, _ingested_at, amount FROM staged WHERE month IS NOT NULL AND cost_center IS NOT NULL AND profit_center IS NOT NULL AND business_area IS NOT NULL AND company IS NOT NULL AND account IS NOT NULL AND phase IS NOT NULL AND audit_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY month, cost_center, profit_center, business_area, company, account, phase, audit_code, _ingested_at
                             ORDER BY _source_file DESC NULLS LAST, amount DESC NULLS LAST, period_type DESC NULLS LAST) = 1
), compared AS (
  SELECT month, _ingested_at, amount,
         lag(amount) OVER (PARTITION BY month, cost_center, profit_center, business_area, company, account, phase, audit_code ORDER BY _ingested_at) AS previous,
         lag(_ingested_at) OVER (PARTITION BY month, cost_center, profit_center, business_area, company, account, phase, audit_code ORDER BY _ingested_at) IS NOT NULL AS seen
  FROM versions
)
SELECT month, count(DISTINCT _ingested_at)::BIGINT AS loads, min(_ingested_at) AS first_load,
       max(_ingested_at) AS last_load,
       max(_ingested_at) FILTER (WHERE NOT seen OR amount IS DISTINCT FROM previous) AS last_change,
       count(*) FILTER (WHERE NOT seen)::BIGINT AS new_keys,
       count(*) FILTER (WHERE seen AND amount IS DISTINCT FROM previous)::BIGINT AS revised_keys,
       count(*) FILTER (WHERE seen AND amount IS NOT DISTINCT FROM previous)::BIGINT AS restated_keys
FROM compared GROUP BY month
