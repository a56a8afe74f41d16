-- Bronze without loads that hold the same set of lines as the file's load just before.
WITH loads AS (
  SELECT _source_file, _ingested_at,
         list_sort(list(DISTINCT struct_pack(raw_month := raw_month, raw_entity_org := raw_entity_org, raw_profit_center := raw_profit_center, raw_business_area := raw_business_area, raw_company := raw_company, raw_account := raw_account, raw_period_type := raw_period_type, raw_phase := raw_phase, raw_audit_tracking := raw_audit_tracking, raw_value := raw_value + 0.0)::VARCHAR)) AS lines
  FROM ledger_bronze GROUP BY ALL
), repeats AS (
  SELECT _source_file, _ingested_at FROM loads
  QUALIFY lines = lag(lines) OVER (PARTITION BY _source_file ORDER BY _ingested_at)
)
SELECT b.* FROM ledger_bronze b ANTI JOIN repeats USING (_source_file, _ingested_at)
