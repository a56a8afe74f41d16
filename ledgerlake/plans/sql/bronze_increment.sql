-- Bronze rows loaded strictly after Silver's high-water mark.
SELECT * FROM ledger_bronze WHERE _ingested_at > (SELECT coalesce(max(_ingested_at), TIMESTAMPTZ '1970-01-01 00:00:00+00') FROM silver_snapshot)
