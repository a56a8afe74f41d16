-- What the router moves on each UTC day, and what it met before.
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
admitted AS (
  SELECT n.* FROM notices n
  WHERE NOT (ends_with(name, '/') OR ends_with(name, '.keep')) AND ends_with(lower(name), '.csv')
    AND EXISTS (SELECT 1 FROM landing_objects l WHERE l.bucket = n.bucket AND l.object_name = n.name)
),
days AS (
  SELECT publish_time::DATE AS run_date, bucket, name, count(*)::BIGINT AS notices FROM admitted GROUP BY ALL
)
SELECT run_date, bucket, name, 'pending/' || name AS destination, notices,
       run_date = min(run_date) OVER (PARTITION BY bucket, name) AS moved
FROM days
