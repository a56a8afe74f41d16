-- Every loadable object and every Bronze file, with its notices, loads and status.
WITH decoded AS (
  SELECT message_id, publish_time, delivery_attempt,
         attributes['bucketId'] AS ab, attributes['objectId'] AS an,
         try(decode(try(from_base64(data)))) AS body
  FROM file_notices
), parsed AS (
  SELECT *, coalesce(ab <> '' AND an <> '', false) AS from_attr,
         CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS j
  FROM decoded
), picked AS (
  SELECT message_id, publish_time, delivery_attempt,
         CASE WHEN from_attr THEN ab ELSE j->>'bucket' END AS bucket,
         CASE WHEN from_attr THEN an ELSE j->>'name' END AS name,
         CASE WHEN from_attr THEN 'attributes' ELSE 'body' END AS source
  FROM parsed
), notices AS (
  SELECT * FROM picked WHERE coalesce(bucket <> '', false) AND coalesce(name <> '', false)
),
told AS (SELECT bucket, name AS object_name, count(*)::BIGINT AS notices FROM notices GROUP BY ALL),
files AS (
  SELECT CASE WHEN starts_with(_source_file, 'file:/landing/') THEN substr(_source_file, 15) ELSE _source_file END AS object_name,
         count(DISTINCT _ingested_at)::BIGINT AS loads, count(*)::BIGINT AS bronze_rows, max(_ingested_at) AS last_load
  FROM ledger_bronze GROUP BY 1
)
SELECT object_name, o.bucket, coalesce(notices, 0)::BIGINT AS notices, coalesce(loads, 0)::BIGINT AS loads,
       coalesce(bronze_rows, 0)::BIGINT AS bronze_rows, last_load,
       CASE WHEN o.bucket IS NULL THEN 'gone' WHEN loads > 0 THEN 'loaded'
            WHEN starts_with(object_name, 'pending/') THEN 'waiting' WHEN starts_with(object_name, 'processing/') THEN 'stuck'
            WHEN starts_with(object_name, 'processed/') THEN 'missing' ELSE 'unrouted' END AS status
FROM landing_objects o FULL JOIN files f USING (object_name) LEFT JOIN told t USING (bucket, object_name)
WHERE loads IS NOT NULL OR (lower(object_name) LIKE '%.csv' AND NOT ends_with(object_name, '/') AND NOT ends_with(object_name, '.keep'))
