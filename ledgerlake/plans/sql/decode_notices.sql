-- Bucket and object name of every notification that decodes.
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
)
SELECT * FROM notices
