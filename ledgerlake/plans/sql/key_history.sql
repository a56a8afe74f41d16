-- Every version of every complete ledger key in load order, with its fate.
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
cand AS (SELECT * FROM staged WHERE month IS NOT NULL AND cost_center IS NOT NULL AND profit_center IS NOT NULL AND business_area IS NOT NULL AND company IS NOT NULL AND account IS NOT NULL AND phase IS NOT NULL AND audit_code IS NOT NULL),
fence AS (SELECT avg(abs(amount)) + 10 * stddev_samp(abs(amount)) AS f FROM cand WHERE isfinite(amount)),
versions AS (
  SELECT cand.*, coalesce(isfinite(amount) AND abs(amount) <= (SELECT f FROM fence), false) AS eligible,
         row_number() OVER (PARTITION BY month, cost_center, profit_center, business_area, company, account, phase, audit_code ORDER BY _ingested_at NULLS FIRST, _source_file NULLS FIRST, amount NULLS FIRST, period_type NULLS FIRST) AS version
  FROM cand
),
winners AS (
  SELECT month, cost_center, profit_center, business_area, company, account, phase, audit_code, max(version) AS version, arg_max(amount, version) AS silver_amount,
         arg_max(_ingested_at, version) AS silver_ingested_at
  FROM versions WHERE eligible GROUP BY month, cost_center, profit_center, business_area, company, account, phase, audit_code
)
SELECT month, cost_center, profit_center, business_area, company, account, phase, audit_code, v.version, _ingested_at, _source_file, period_type, amount,
       CASE WHEN amount IS NULL THEN 'no_amount' WHEN NOT isfinite(amount) THEN 'non_finite'
            WHEN NOT eligible THEN 'outlier' WHEN v.version = w.version THEN 'kept' ELSE 'superseded' END AS outcome,
       silver_amount, silver_ingested_at
FROM versions v LEFT JOIN winners w USING (month, cost_center, profit_center, business_area, company, account, phase, audit_code)
