-- Each amount of every ledger key with the time span in which it was the valid one.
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
kept AS (SELECT cand.* FROM cand, fence WHERE isfinite(amount) AND abs(amount) <= fence.f),
versions AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY month, cost_center, profit_center, business_area, company, account, phase, audit_code, _ingested_at ORDER BY _source_file DESC NULLS LAST, amount DESC NULLS LAST, period_type DESC NULLS LAST) = 1
),
marked AS (
  SELECT *, coalesce(lag(amount) OVER w <> amount, true)::INT AS starts FROM versions
  WINDOW w AS (PARTITION BY month, cost_center, profit_center, business_area, company, account, phase, audit_code ORDER BY _ingested_at)
),
periods AS (
  SELECT *, sum(starts) OVER (PARTITION BY month, cost_center, profit_center, business_area, company, account, phase, audit_code ORDER BY _ingested_at) AS period FROM marked
),
spans AS (
  SELECT month, cost_center, profit_center, business_area, company, account, phase, audit_code, arg_min(amount, _ingested_at) AS amount, min(_ingested_at) AS valid_from, count(*)::BIGINT AS loads
  FROM periods GROUP BY month, cost_center, profit_center, business_area, company, account, phase, audit_code, period
)
SELECT month, cost_center, profit_center, business_area, company, account, phase, audit_code, amount, valid_from,
       lead(valid_from) OVER (PARTITION BY month, cost_center, profit_center, business_area, company, account, phase, audit_code ORDER BY valid_from) AS valid_to, loads
FROM spans
