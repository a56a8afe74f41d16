-- How each load moved each company's budget, from opening to closing total.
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
  QUALIFY row_number() OVER (PARTITION BY month, cost_center, profit_center, business_area, company, account, phase, audit_code, _ingested_at ORDER BY _ingested_at DESC, _source_file DESC NULLS LAST, amount DESC NULLS LAST, period_type DESC NULLS LAST) = 1
),
moves AS (
  SELECT company, _ingested_at, amount, lag(amount) OVER (PARTITION BY month, cost_center, profit_center, business_area, company, account, phase, audit_code ORDER BY _ingested_at) AS before FROM versions
),
loads AS (
  SELECT company, _ingested_at, coalesce(sum(amount) FILTER (before IS NULL), 0) AS added,
         coalesce(sum(amount - before) FILTER (amount > before), 0) AS increased,
         coalesce(sum(amount - before) FILTER (amount < before), 0) AS decreased
  FROM moves GROUP BY ALL
),
-- The total just before a load is that of the latest versions of earlier loads.
opened AS (
  SELECT l.company, l._ingested_at, coalesce(sum(v.amount), 0) AS opening
  FROM loads l LEFT JOIN (
    SELECT company, amount, _ingested_at AS since, lead(_ingested_at) OVER (PARTITION BY month, cost_center, profit_center, business_area, company, account, phase, audit_code ORDER BY _ingested_at) AS until
    FROM versions
  ) v ON v.company = l.company AND v.since < l._ingested_at AND (v.until IS NULL OR v.until >= l._ingested_at)
  GROUP BY ALL
)
SELECT company, _ingested_at, opening, added, increased, decreased, opening + added + increased + decreased AS closing
FROM loads JOIN opened USING (company, _ingested_at)
