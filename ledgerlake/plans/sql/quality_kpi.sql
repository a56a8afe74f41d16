-- Bronze, Silver and reject counts, the reject rate and the reduction.
WITH c AS (
  SELECT (SELECT count(*) FROM ledger_bronze)::BIGINT AS bronze_rows,
         (SELECT count(*) FROM silver_snapshot)::BIGINT AS silver_rows,
         (SELECT count(*) FROM reject_log)::BIGINT AS reject_rows,
         (SELECT max(_ingested_at) FROM ledger_bronze) AS _computed_at
)
SELECT bronze_rows, silver_rows, reject_rows,
       CASE WHEN bronze_rows <> 0 THEN sign(reject_rows) * ((abs(reject_rows) * 20000 + bronze_rows) // (2 * bronze_rows)) / 100.0 END AS reject_pct,
       CASE WHEN bronze_rows <> 0 THEN sign(bronze_rows - silver_rows) * ((abs(bronze_rows - silver_rows) * 20000 + bronze_rows) // (2 * bronze_rows)) / 100.0 END AS reduction_pct,
       _computed_at
FROM c
