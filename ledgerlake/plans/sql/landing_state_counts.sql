-- Objects, bytes and loadable files per bucket and top-level folder.
SELECT bucket,
       CASE WHEN strpos(object_name, '/') > 0 THEN split_part(object_name, '/', 1) ELSE '' END AS state,
       count(*)::BIGINT AS objects, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (WHERE NOT (ends_with(object_name, '/') OR ends_with(object_name, '.keep'))
                          AND ends_with(lower(object_name), '.csv'))::BIGINT AS accepted,
       min(updated_at) AS oldest_update, max(updated_at) AS newest_update
FROM landing_objects GROUP BY ALL
