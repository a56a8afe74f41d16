-- Silver lines and total, rejects and anomalies per company and month.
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
rfence AS (SELECT avg(abs(amount)) + 10 * stddev_samp(abs(amount)) AS f FROM staged WHERE isfinite(amount)),
rejects AS (SELECT staged.* FROM staged, rfence WHERE concat_ws(', ', CASE WHEN month IS NULL THEN 'invalid_month' END, CASE WHEN cost_center IS NULL THEN 'missing_cost_center' END, CASE WHEN profit_center IS NULL THEN 'missing_profit_center' END, CASE WHEN business_area IS NULL THEN 'missing_business_area' END, CASE WHEN company IS NULL THEN 'missing_company' END, CASE WHEN account IS NULL THEN 'missing_account' END, CASE WHEN phase IS NULL THEN 'missing_phase' END, CASE WHEN audit_code IS NULL THEN 'missing_audit_code' END, CASE WHEN amount IS NOT NULL AND NOT isfinite(amount) THEN 'non_finite' END, CASE WHEN isfinite(amount) AND abs(amount) > rfence.f THEN 'outlier' END) <> ''),
afence AS (SELECT avg(abs(amount)) + 10 * stddev_samp(abs(amount)) AS f FROM silver_snapshot WHERE isfinite(amount)),
anomalies AS (SELECT s.* FROM silver_snapshot s, afence WHERE abs(s.amount) > afence.f),
s AS (SELECT company, month, count(*) AS silver_rows, sum(amount) AS silver_total FROM silver_snapshot GROUP BY ALL),
r AS (SELECT company, month, count(*) AS reject_rows FROM rejects WHERE company IS NOT NULL AND month IS NOT NULL GROUP BY ALL),
a AS (SELECT company, month, count(*) AS anomaly_rows FROM anomalies GROUP BY ALL),
k AS (SELECT company, month FROM s UNION SELECT company, month FROM r)
SELECT k.company, k.month, coalesce(s.silver_rows, 0)::BIGINT AS silver_rows, s.silver_total,
       coalesce(r.reject_rows, 0)::BIGINT AS reject_rows, coalesce(a.anomaly_rows, 0)::BIGINT AS anomaly_rows
FROM k
LEFT JOIN s ON s.company = k.company AND s.month = k.month
LEFT JOIN r ON r.company = k.company AND r.month = k.month
LEFT JOIN a ON a.company = k.company AND a.month = k.month
