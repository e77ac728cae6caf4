WITH cand AS (
  SELECT DISTINCT object_id, update_ts, doc FROM order_docs
  WHERE update_ts > TIMESTAMP '2026-04-01 00:00:00' - INTERVAL 8 DAY AND update_ts <= TIMESTAMP '2026-04-01 00:00:00'
  ORDER BY update_ts, object_id, doc LIMIT 10000
), folded AS (
  SELECT object_id, min(update_ts) AS update_ts, arg_max(doc, (update_ts, doc)) AS doc FROM cand GROUP BY object_id
)
SELECT object_id,
       regexp_replace(regexp_replace(doc, '\{\s*"\$oid"\s*:\s*("(?:[^"\\]|\\.)*")\s*\}', '\1', 'g'),
                      '\{\s*"\$date"\s*:\s*"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.\d*)?(?:Z|[+-]00:?00)?"\s*\}',
                      '"\1 \2"', 'g') AS object_value,
       update_ts, CAST(row_number() OVER (ORDER BY update_ts, object_id) AS BIGINT) AS id
FROM folded
