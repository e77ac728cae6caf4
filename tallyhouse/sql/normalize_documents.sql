WITH docs AS (
  SELECT 'users' AS collection, object_id, update_ts, doc FROM user_docs
  UNION ALL SELECT 'restaurants', object_id, update_ts, doc FROM restaurant_docs
  UNION ALL SELECT 'orders', object_id, update_ts, doc FROM order_docs
)
SELECT collection, object_id, update_ts,
       regexp_replace(regexp_replace(doc, '\{\s*"\$oid"\s*:\s*("(?:[^"\\]|\\.)*")\s*\}', '\1', 'g'),
                      '\{\s*"\$date"\s*:\s*"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.\d*)?(?:Z|[+-]00:?00)?"\s*\}',
                      '"\1 \2"', 'g') AS value
FROM docs
