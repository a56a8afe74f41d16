-- Export files appended by more than one load.
WITH per_load AS (
  SELECT _source_file, _ingested_at, count(*) AS n FROM ledger_bronze GROUP BY ALL
)
SELECT _source_file, count(*)::BIGINT AS loads, min(_ingested_at) AS first_load,
       max(_ingested_at) AS last_load, sum(n)::BIGINT AS rows, arg_min(n, _ingested_at)::BIGINT AS first_load_rows
FROM per_load GROUP BY _source_file HAVING count(*) > 1
