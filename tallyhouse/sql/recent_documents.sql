WITH c AS (
  SELECT DISTINCT object_id, update_ts, doc FROM order_docs
  WHERE update_ts > TIMESTAMP '2026-04-01 00:00:00' - INTERVAL 8 DAY AND update_ts <= TIMESTAMP '2026-04-01 00:00:00'
)
SELECT CAST(row_number() OVER (ORDER BY update_ts, object_id, doc) AS INTEGER) AS position, object_id, update_ts, doc
FROM c ORDER BY update_ts, object_id, doc LIMIT 10000
