-- NULL key columns and repeated keys of the stored Silver.
WITH nulls AS (
  SELECT 'not_null(month)' AS rule, month, cost_center, profit_center, business_area, company, account, phase, audit_code, 1::BIGINT AS occurrences FROM silver_snapshot WHERE month IS NULL UNION ALL SELECT 'not_null(cost_center)' AS rule, month, cost_center, profit_center, business_area, company, account, phase, audit_code, 1::BIGINT AS occurrences FROM silver_snapshot WHERE cost_center IS NULL UNION ALL SELECT 'not_null(profit_center)' AS rule, month, cost_center, profit_center, business_area, company, account, phase, audit_code, 1::BIGINT AS occurrences FROM silver_snapshot WHERE profit_center IS NULL UNION ALL SELECT 'not_null(business_area)' AS rule, month, cost_center, profit_center, business_area, company, account, phase, audit_code, 1::BIGINT AS occurrences FROM silver_snapshot WHERE business_area IS NULL UNION ALL SELECT 'not_null(company)' AS rule, month, cost_center, profit_center, business_area, company, account, phase, audit_code, 1::BIGINT AS occurrences FROM silver_snapshot WHERE company IS NULL UNION ALL SELECT 'not_null(account)' AS rule, month, cost_center, profit_center, business_area, company, account, phase, audit_code, 1::BIGINT AS occurrences FROM silver_snapshot WHERE account IS NULL UNION ALL SELECT 'not_null(phase)' AS rule, month, cost_center, profit_center, business_area, company, account, phase, audit_code, 1::BIGINT AS occurrences FROM silver_snapshot WHERE phase IS NULL UNION ALL SELECT 'not_null(audit_code)' AS rule, month, cost_center, profit_center, business_area, company, account, phase, audit_code, 1::BIGINT AS occurrences FROM silver_snapshot WHERE audit_code IS NULL
), dupes AS (
  SELECT 'unique(key)' AS rule, month, cost_center, profit_center, business_area, company, account, phase, audit_code, count(*)::BIGINT AS occurrences
  FROM silver_snapshot WHERE month IS NOT NULL AND cost_center IS NOT NULL AND profit_center IS NOT NULL AND business_area IS NOT NULL AND company IS NOT NULL AND account IS NOT NULL AND phase IS NOT NULL AND audit_code IS NOT NULL GROUP BY month, cost_center, profit_center, business_area, company, account, phase, audit_code HAVING count(*) > 1
)
SELECT * FROM nulls UNION ALL SELECT * FROM dupes
