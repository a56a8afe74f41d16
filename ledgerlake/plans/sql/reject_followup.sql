-- Each logged reject with the later Silver entry that corrects it, if there is one.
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
built AS (
  SELECT month, cost_center, profit_center, business_area, company, account, period_type, phase, audit_code, amount, _ingested_at, _source_file, (SELECT max(_ingested_at) FROM ledger_bronze) AS _silver_processed_at
  FROM kept
  QUALIFY row_number() OVER (PARTITION BY month, cost_center, profit_center, business_area, company, account, phase, audit_code ORDER BY _ingested_at DESC, _source_file DESC NULLS LAST, amount DESC NULLS LAST, period_type DESC NULLS LAST) = 1
),
rejects AS (SELECT *, row_number() OVER () AS id, (r.month IS NULL)::INT + (r.cost_center IS NULL)::INT + (r.profit_center IS NULL)::INT + (r.business_area IS NULL)::INT + (r.company IS NULL)::INT + (r.account IS NULL)::INT + (r.phase IS NULL)::INT + (r.audit_code IS NULL)::INT AS missing FROM reject_log r),
found AS (
  SELECT r.id, count(*) AS n, any_value(b.amount) AS amount, any_value(b._ingested_at) AS at
  FROM rejects r JOIN built b ON r.missing < 2 AND b._ingested_at > r._ingested_at AND (r.month IS NULL OR r.month = b.month) AND (r.profit_center IS NULL OR r.profit_center = b.profit_center) AND (r.business_area IS NULL OR r.business_area = b.business_area) AND (r.company IS NULL OR r.company = b.company) AND (r.account IS NULL OR r.account = b.account) AND (r.phase IS NULL OR r.phase = b.phase) AND (r.audit_code IS NULL OR r.audit_code = b.audit_code)
   AND (r.cost_center IS NULL OR r.cost_center = b.cost_center
        OR (r.profit_center IS NULL AND b.cost_center = 'NCC' AND b.profit_center = r.cost_center))
  GROUP BY r.id
)
SELECT r.* EXCLUDE (id, missing),
       CASE WHEN missing >= 2 THEN 'unidentifiable' WHEN n IS NULL THEN 'open' WHEN n = 1 THEN 'corrected' ELSE 'ambiguous' END AS status,
       CASE WHEN n = 1 THEN f.amount END AS corrected_amount, CASE WHEN n = 1 THEN f.at END AS corrected_at
FROM rejects r LEFT JOIN found f ON f.id = r.id
