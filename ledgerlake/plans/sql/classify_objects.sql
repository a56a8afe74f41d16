-- Decision and pending destination for every listed landing object.
WITH d AS (
  SELECT object_name, bucket,
         CASE WHEN ends_with(object_name, '/') OR ends_with(object_name, '.keep') THEN 'ignored'
              WHEN NOT ends_with(lower(object_name), '.csv') THEN 'rejected'
              ELSE 'accepted' END AS decision
  FROM landing_objects
)
SELECT object_name, bucket, decision,
       CASE WHEN decision = 'accepted' THEN 'pending/' || object_name END AS destination
FROM d
